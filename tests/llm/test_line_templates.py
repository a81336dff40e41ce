"""Tests for template-based boilerplate line removal. All page content is synthetic."""

import random

from cartlake.llm.line_templates import TemplateTree
from tests.llm.corpus import documents, generate_words, get_python_plan_nodes
from tests.support import collect_sorted_tuples


def test_generalises_variable_fields_and_preserves_prose(spark, as_if_large):
    rng = random.Random(0)
    names = [
        "ada",
        "ada",
        "ada",
        *map("".join, zip(generate_words(rng, 300), generate_words(rng, 300))),
    ]
    bodies = ["Posted by " + " ".join(generate_words(rng, 6)) for _ in names]
    pages = [
        f"Page {n} of 77\n{body}\nPosted by {name} in the general news forum\n\n{n} {n + 1}"
        for n, (name, body) in enumerate(zip(names, bodies))
    ]
    result = TemplateTree().clean(documents(spark, enumerate(pages)))
    expected = [
        (n, f"{body}\n\n{n} {n + 1}", 5, [0, 2]) for n, body in enumerate(bodies)
    ]
    assert collect_sorted_tuples(result) == expected
    assert not get_python_plan_nodes(result)


def test_two_templates_can_share_a_leaf(spark):
    lines = [
        f"Sent from my {device} on the way home"
        for device in ("phone", "tablet", "watch")
    ]
    lines += [
        f"Sent from {place} with love and best wishes"
        for place in ("Rome", "Oslo", "Lima")
    ]
    lines += ["Sent from nowhere to anybody who will listen"]
    result = TemplateTree().clean(documents(spark, enumerate(lines)))
    assert [text for _, text in collect_sorted_tuples(result, "doc_id", "text")] == [
        ""
    ] * 6 + lines[6:]


def test_requires_templates_in_multiple_documents_and_handles_edge_cases(spark):
    unique_lines = [f"own{n}x{'y' * (n % 7)}" for n in range(20_000)]
    rows = [
        (None, "All rights reserved\nno id"),
        (1, "chorus line\nchorus line\nchorus line"),
        (2, "said thrice"),
        (2, "said thrice"),
        (2, "said thrice"),
        (3, None),
        (4, ""),
        (5, " \n\n"),
        (6, " All  rights\treserved\r\nend"),
        (7, "\n".join([*unique_lines, "All rights reserved"])),
    ]
    assert collect_sorted_tuples(TemplateTree().clean(documents(spark, rows))) == [
        (None, "no id", 2, [0]),
        (*rows[1], 3, []),
        *[(2, "said thrice", 1, [])] * 3,
        (3, None, 0, []),
        (4, "", 1, []),
        (5, " \n\n", 3, []),
        (6, "end", 2, [0]),
        (7, "\n".join(unique_lines), 20_001, [20_000]),
    ]


def test_short_templates_allow_one_or_two_variable_words(spark):
    boilerplate = [
        f"Posted by {name}"
        for name in ("ada", "bob", "cy", "Al Ash", "Bo Elm", "Di Oak")
    ]
    boilerplate += [
        f"Write to {name} for help" for name in ("Al Ash", "Bo Elm", "Di Oak")
    ]
    content = ["Edited by ada", "Edited by bob", "Dear ada", "Dear bob", "Dear cy"]
    content += [
        f"It was {suffix}" for suffix in ("a long day", "not my fault", "cold up there")
    ]
    result = TemplateTree().clean(documents(spark, enumerate(boilerplate + content)))
    assert [text for _, text in collect_sorted_tuples(result, "doc_id", "text")] == [
        ""
    ] * len(boilerplate) + content


def test_preserves_short_prose_with_common_prefix(spark):
    rng = random.Random(0)
    lines = [f"In the {place}" for place in ("end", "rain", "garden")]
    lines += [
        "In the " + " ".join(generate_words(rng, count)) for count in range(8, 14)
    ]
    result = TemplateTree().clean(documents(spark, enumerate(lines)))
    assert [
        text for _, text in collect_sorted_tuples(result, "doc_id", "text")
    ] == lines


def test_deduplicates_lines_across_distinct_texts_keeping_first(spark, as_if_large):
    rng = random.Random(0)
    long_line, short_line, duplicate_text = (
        " ".join(generate_words(rng, count)) for count in (60, 12, 60)
    )
    rows = [
        (None, f"{short_line}\nno id"),
        (9, f"ninth\n{short_line}"),
        (2, f"{long_line}\nsecond\n{long_line}"),
        (1, f"first\n{long_line}"),
        (3, duplicate_text),
        (4, duplicate_text),
    ]
    assert collect_sorted_tuples(TemplateTree().clean(documents(spark, rows))) == [
        (None, "no id", 2, [0]),
        (1, f"first\n{long_line}", 2, []),
        (2, "second", 3, [0, 2]),
        (3, duplicate_text, 1, []),
        (4, duplicate_text, 1, []),
        (9, f"ninth\n{short_line}", 2, []),
    ]

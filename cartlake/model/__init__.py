"""Dimensions, facts and marts, implemented as pure DataFrame transformations."""

"""Jobs that load the source database and build, refresh and publish the lake."""

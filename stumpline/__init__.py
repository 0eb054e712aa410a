"""Cricket score analytics on Spark: from polled feed responses to marts, ratings and alerts."""

"""Player activity per game: the merge of live events with the warehouse, and the reports built on both."""

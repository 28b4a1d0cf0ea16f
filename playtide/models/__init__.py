"""Statistical models of servers, activity and the catalog, fitted with aggregates or with Spark MLlib."""

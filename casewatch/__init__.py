"""casewatch: daily risk monitoring and attribution over order-access logs, on Spark."""

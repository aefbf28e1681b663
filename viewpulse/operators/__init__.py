"""DataFrame operators: staging, mart, cleaning, dashboard reports, insights, data quality."""

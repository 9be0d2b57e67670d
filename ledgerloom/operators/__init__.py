"""Silver, gold and mart transformations, reports, KPIs and analytics operators."""

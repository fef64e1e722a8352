"""Table-level transforms: silver cleaning and quarantine, gold KPIs, reconciliation, reports."""

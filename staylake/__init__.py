"""Hotel-booking warehouse on Spark: raw partner data to cleaned silver tables, a quarantine of
rejected rows, monthly gold KPIs reconciled against silver, and reports over them."""

__version__ = "0.1.0"

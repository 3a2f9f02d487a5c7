"""The fourteen KPI views that the dashboard reads."""

"""Dashboard pages and analyses beyond the KPI views: retention, customers, revenue, baskets and estimates."""

"""Models trained on the mart: churn, customer value, segments, recommendations, forecasts and attribution.

Each predictive job takes a cutoff date. Predictions use only data from before the cutoff, and the actuals that
follow are returned alongside them so that every run can be evaluated.
"""

from datetime import date

CUTOFF = date(2020, 10, 1)
"""Default start date of the prediction period."""

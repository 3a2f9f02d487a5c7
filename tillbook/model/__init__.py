"""The data model: cleaned staging tables and the star schema built from them."""

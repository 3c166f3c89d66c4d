"""The racing jobs as DataFrame plans: flattening, silver, gold, warehouse star,
reports, features, models and the end-to-end refresh."""

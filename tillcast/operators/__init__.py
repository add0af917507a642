"""DataFrame transformations, independent of where inputs and outputs are stored.

DataFrame arguments are named after their pipeline stage:

- `raw`: daily source records, with the date still a string;
- `sales`: the raw records that are valid sales, from `sales.filter_valid_sales`;
- `counts`: one row per shop, item and month, from `monthly.aggregate_monthly_counts`;
- `grid`: the shop-item pairs to forecast, each identified by a `grid_id`.
"""

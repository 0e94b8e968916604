"""Reports for the shop's dashboards, built on the same business rules as the marts.

Each report takes a session and a source and returns a DataFrame. A *counted order* is one that
meets the minimum order amount, regardless of status; a *sale* is a completed counted order.

Window functions run on data pre-aggregated to daily or monthly grain, so the date range bounds their
partition size. Where partitions would be unbounded, `OrderedGroups` or an aggregation is used instead.
"""

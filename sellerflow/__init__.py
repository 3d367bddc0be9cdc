"""sellerflow: Spark jobs over online sellers' purchase logs, cost catalogs and repricer exports.

The package turns raw buy-sheet lines of many sellers into prep-center manifests,
reconciles purchases against each seller's cost catalog (new products, filled costs,
cost drift), produces listing feeds and change reports, and backfills missing costs
in repricer exports. Every job is a DataFrame plan over all sellers at once, with
``tenant`` as an ordinary column.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]

"""Price-history and discount analytics on Spark.

The package turns a store catalogue and its price-change log into validated
analysis tables (price records, discount episodes, a censoring-aware
per-game discount summary), benchmarks proposed first-discount plans against
comparable games, and provides profiling, data-quality checks and
statistical tests, all as DataFrame-to-DataFrame functions.

Layout:

- ``sources``   readers and writers (Parquet tables, raw payloads, CSV, atomic publish)
- ``functions`` column builders (text stripping, UTC handling, tiers and bands)
- ``operators`` reusable distributed operators (skew-safe timeline scans, exact
  quantiles, histograms, contingency tables, statistical tests, key audits)
- ``plans``     the jobs themselves, each a function of (spark, root)
- ``streaming`` continuous ingestion of price-history responses
"""

from saletide.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]

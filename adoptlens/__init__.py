"""Sales-channel adoption analytics on Spark.

The package turns raw ERP extracts (masters and invoice movement) and an
ordering platform's user exports into a star schema, an adoption funnel with
a per-customer action plan, channel revenue comparisons across fiscal cycles
and reconciliation checks.  Every operator is a plain DataFrame transform so
that Catalyst can prune, push down and plan the shuffles.
"""

from adoptlens.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]

"""DataFrame operators. No donor column names are hard-coded; the jobs in `plans` supply them."""

"""DataFrame -> DataFrame operators: cleaning, sync, model parsing, scoring, audits, summaries."""

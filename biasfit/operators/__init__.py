"""DataFrame-to-DataFrame operators: splitting, effect fitting, scoring, ranking, counting."""

"""Table-to-table operators: ordering, preparation, metrics, linear models, trees, forests, experiments."""

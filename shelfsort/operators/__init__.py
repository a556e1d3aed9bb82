"""DataFrame transformations: the scorers, the decision cascade, evaluation and reports."""

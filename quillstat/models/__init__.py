"""Models trained on book text.

The three predictive models are tables of sums and counts. Training uses aggregations and scoring
uses joins, so the vocabulary, authors and subjects do not have to fit on one machine, and all
cross-validation folds are trained in a single pass over the text.
"""

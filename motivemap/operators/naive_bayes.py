"""Naive Bayes classifier that predicts drivers from terms, with the model stored as a DataFrame.

MLlib's version adds the same pseudo-count to every class. Titles are mostly rare words, and that
smoothing turns each of them into evidence for the majority class. Here counts shrink towards the
class priors instead, so rare words have little effect and unseen words have none.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motivemap.functions.labels import count_per_driver, top_driver
from motivemap.operators.joins import lookup_join
from motivemap.sources.storage import checkpoint
from motivemap.taxonomy import DRIVERS

# Number of occurrences at which a term's own counts have the same weight as the class priors.
PRIOR_STRENGTH = 8

# An empty sentinel term is added to every row to count the examples and store the prior.
_IS_PRIOR = "term = ''"


def fit_term_model(examples: DataFrame, terms_col: str, label_col: str) -> DataFrame:
    """Compute the log evidence for each ``term``, with one column per driver."""
    occurrences = examples.select(_explode_terms(terms_col), label_col)
    term_counts = checkpoint(
        occurrences.groupBy("term").agg(*count_per_driver(label_col))
    )
    label_counts = term_counts.filter(_IS_PRIOR).first() or dict.fromkeys(DRIVERS, 0)
    n_examples = sum(label_counts[name] for name in DRIVERS)
    priors = {
        name: (label_counts[name] + 1) / (n_examples + len(DRIVERS)) for name in DRIVERS
    }
    evidence_exprs = [
        f"ln(if({_IS_PRIOR}, {prior}D, 1 + {name} / {PRIOR_STRENGTH * prior}D)) AS {name}"
        for name, prior in priors.items()
    ]
    return term_counts.selectExpr("term", *evidence_exprs)


def predict_from_terms(df: DataFrame, terms_col: str, model: DataFrame) -> DataFrame:
    """Replace ``terms_col`` with ``predicted_driver`` and its probability, ``confidence``.

    The first of the remaining columns must uniquely identify each row.
    """
    other_cols = [name for name in df.columns if name != terms_col]
    normaliser_sql = " + ".join(
        f"exp({name} - greatest({', '.join(DRIVERS)}))" for name in DRIVERS
    )
    occurrences = checkpoint(df).select(*other_cols, _explode_terms(terms_col))
    return (
        lookup_join(occurrences, model, ["term"], spread_by=other_cols[0])
        .groupBy(*other_cols)
        .agg(*[F.expr(f"sum(coalesce({name}, 0)) AS {name}") for name in DRIVERS])
        .select(
            *other_cols,
            top_driver().alias("predicted_driver"),
            F.expr(f"1 / ({normaliser_sql}) AS confidence"),
        )
    )


def _explode_terms(terms_col: str) -> Column:
    return F.expr(f"explode(array_distinct(array_append({terms_col}, ''))) AS term")

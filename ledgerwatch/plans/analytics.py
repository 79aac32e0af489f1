"""Graph and model jobs over the raw events."""

from __future__ import annotations

from ..operators import classifier, graph
from ..operators.scoring import score_transactions
from ..operators.typing import parse_raw
from ..sources.tables import materialize, read_table


def transfer_graph_components(spark, tables_dir):
    typed = parse_raw(read_table(spark, tables_dir, "raw_transactions"))
    return graph.connected_components(graph.transfer_edges(typed))


def fraud_classifier(spark, tables_dir):
    """Every transaction with a fraud probability from a model trained on the
    labelled rows outside the held-out fifth."""
    typed = materialize(parse_raw(read_table(spark, tables_dir, "raw_transactions")), spark, "typed")
    scored = materialize(score_transactions(typed), spark, "scored")
    scores, _ = classifier.train_and_score(scored)
    return scores

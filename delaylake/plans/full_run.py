"""Entry point for the end-to-end pipeline, from landing files to scored voyages."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from delaylake.concurrency import run_concurrently
from delaylake.functions.text import hashed_word_vector
from delaylake.operators.embeddings import Embedder
from delaylake.operators.enrichment import Enricher
from delaylake.plans import bronze, gold, models, silver
from delaylake.sources.datasets import LakeDataset
from delaylake.storage.lake import Lake


class QualityError(RuntimeError):
    """Raised when the typed tables fail reconciliation with their raw tables, blocking downstream stages."""


def run_all(
    lake: Lake,
    landing_path: str,
    as_of: datetime | None = None,
    enrich: Enricher | None = None,
    embed: Embedder = hashed_word_vector,
) -> None:
    """Load new files, then rebuild the typed tables, the analysis, the features and the model.

    Layers are built in order, and the tables within a layer concurrently. Files are loaded exactly
    once and every later stage replaces its table atomically, so a run interrupted at any point can
    be restarted and produces the same tables.
    """
    data = LakeDataset(lake)
    lake.create()
    bronze.load_landing(lake, landing_path)

    silver.rebuild_all(data, lake, enrich, embed)
    if failures := silver.check_typed_tables(data).faults:
        raise QualityError("; ".join(failures))

    def run_ml_pipeline() -> None:
        gold.publish_features(data, lake, as_of)
        models.train_delay_model(lake)
        models.publish_scores(lake)

    run_concurrently(
        lake.spark, partial(gold.publish_analysis, data, lake), run_ml_pipeline
    )

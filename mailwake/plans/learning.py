"""Jobs that save models and sketches as named warehouse artifacts, and jobs that use them for scoring and estimates.

Each save creates a new version at ``saved/<name>/<number>``. The highest version is used by default.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from mailwake.models import lapse_risk, open_propensity
from mailwake.models.logistic import Model
from mailwake.plans.warehouse import Warehouse
from mailwake.reports import sketches
from mailwake.scratch import materialize, owned_scratch, temporary_folder
from mailwake.sources.locations import Location

logger = logging.getLogger(__name__)

OPEN_MODEL = "open_propensity"
LAPSE_MODEL = "lapse_risk"
REACH_SUMMARIES = "reach_summaries"


def train_open_model(warehouse: Warehouse, today: date) -> str:
    """Train the open propensity model on data from before ``today``, save it and return its path."""
    with owned_scratch(warehouse.spark):
        history = materialize(open_propensity.mail_history(warehouse.activities.read()))
        return _save_artifact(
            warehouse,
            OPEN_MODEL,
            open_propensity.train_model(history, warehouse.contacts.read(), today).save,
        )


def score_mails(
    warehouse: Warehouse, mails: DataFrame, today: date, model_path: str | None = None
) -> DataFrame:
    """Add ``open_probability`` to sent or planned mails using the saved model."""
    model = Model.load(model_path or latest_artifact_path(warehouse, OPEN_MODEL))
    history = open_propensity.mail_history(warehouse.activities.read())
    return open_propensity.score(
        model, mails, history, warehouse.contacts.read(), today
    )


def train_lapse_model(warehouse: Warehouse, today: date) -> str:
    """Train the lapse risk model for engaged contacts, save it and return its path."""
    return _save_artifact(
        warehouse,
        LAPSE_MODEL,
        lapse_risk.train(warehouse.activities.read(), today).save,
    )


def score_contacts(
    warehouse: Warehouse, today: date, model_path: str | None = None
) -> DataFrame:
    """Predict ``lapse_probability`` for contacts that are engaged as of ``today`` using the saved model."""
    model = Model.load(model_path or latest_artifact_path(warehouse, LAPSE_MODEL))
    return lapse_risk.score(model, warehouse.activities.read(), today)


def save_reach_sketches(warehouse: Warehouse) -> str:
    """Save an audience sketch per campaign, event type and month, and return the output path."""
    sketches_df = sketches.build_reach_sketches(
        warehouse.activities.read(), warehouse.contacts.read()
    )
    return _save_artifact(warehouse, REACH_SUMMARIES, sketches_df.write.parquet)


def estimate_reach_for_months(
    warehouse: Warehouse, months: Sequence[str] | None = None
) -> DataFrame:
    """Estimate reach per campaign and event type over the given months (``yyyy-MM``) using only the saved sketches."""
    return sketches.reach_in_months(
        warehouse.spark.read.parquet(latest_artifact_path(warehouse, REACH_SUMMARIES)),
        months,
    )


def latest_artifact_path(warehouse: Warehouse, name: str) -> str:
    folder = _artifact_dir(warehouse, name)
    if not (versions := folder.names()):
        raise ValueError(f"nothing has been saved in {folder.path} yet")
    return (folder / versions[-1]).path


def _artifact_dir(warehouse: Warehouse, name: str) -> Location:
    return Location(warehouse.spark, f"{warehouse.root}/saved/{name}")


def _save_artifact(
    warehouse: Warehouse, name: str, write: Callable[[str], None]
) -> str:
    """Write an artifact to a staging folder, and assign it a version number only once the write is complete."""
    folder = _artifact_dir(warehouse, name)
    with temporary_folder(warehouse.spark, "_staging", parent=folder.path) as staging:
        write((staging / "edition").path)
        version_dir = folder / f"{max(map(int, folder.names()), default=0) + 1:06}"
        (staging / "edition").move_to(version_dir)
    logger.info("saved %s in %s", name, version_dir.path)
    return version_dir.path

"""Session-level settings the jobs read: where tables and checkpoints live.

Nothing here creates a session; callers own it. Storage locations come from the
session so that a cluster can point them at shared storage:

* ``lakestrata.lake.root``  - root folder for schemas created by the jobs; when unset,
  the session's ``spark.sql.warehouse.dir`` is used. ``lakestrata.lake.root.<schema>`` sets
  another root for one schema.
* ``spark.checkpoint.dir``  - shared folder for checkpoints and streaming progress.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "lakestrata.lake.root"


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def lake_root(spark: SparkSession, schema: str | None = None) -> str:
    """Folder under which schemas, or this one schema, get their locations."""
    own = spark.conf.get(f"{LAKE_ROOT_CONF}.{schema}", None) if schema else None
    root = own or spark.conf.get(LAKE_ROOT_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return _strip_slash(root)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    ``DataFrame.checkpoint()`` needs the SparkContext's checkpoint directory; it is set
    from the same setting when the context has none yet. Raises when the session names
    no checkpoint folder at all, since a machine-local fallback would not survive the
    loss of an executor on a cluster.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if not configured and not current:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    if not current:
        sc.setCheckpointDir(configured)
    return _strip_slash(configured or current)


def run_id() -> str:
    """Short unique id for one run of a job (schema suffixes, progress folders)."""
    return uuid.uuid4().hex[:10]


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Folder for one streaming query's progress, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/streams/{name}"

"""SparkSession creation and configuration."""

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

try:
    import yaml
except ImportError:
    yaml = None

DEFAULT_APP_NAME = "tallyline"
HADOOP_PREFIX = "spark.hadoop."

# Hadoop settings for reading a public S3 bucket through s3a:// without credentials.
ANONYMOUS_S3_SETTINGS = {
    "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    "spark.hadoop.fs.s3a.aws.credentials.provider": "org.apache.hadoop.fs.s3a.AnonymousAWSCredentialsProvider",
}

# Reference count for each (session, setting) applied by ``default_settings``.
_applied_settings = Counter()
_applied_settings_lock = Lock()


def open_session(
    master: str | None = None,
    app_name: str = DEFAULT_APP_NAME,
    settings: Mapping[str, object] | None = None,
    builder: SparkSession.Builder | None = None,
) -> SparkSession:
    """Get or create a SparkSession and apply the given settings.

    If ``master`` is omitted, spark-submit determines it. An existing session keeps its master and any
    file system connections it has already opened.
    """
    builder = (builder or SparkSession.builder).appName(app_name)
    if master is not None:
        builder = builder.master(master)
    settings = dict(settings or {})
    spark = builder.config(map=settings).getOrCreate()
    # Spark propagates spark.hadoop.* settings to Hadoop only at startup; unprefixed keys also apply at runtime.
    for key, value in settings.items():
        if key.startswith(HADOOP_PREFIX):
            spark.conf.set(
                key.removeprefix(HADOOP_PREFIX),
                value if isinstance(value, bool) else str(value),
            )
    return spark


def read_settings(path: str) -> dict[str, object]:
    """Read a flat map of Spark settings from a local JSON or YAML file."""
    file = Path(path)
    if file.suffix != ".json" and yaml is None:
        raise RuntimeError(
            f"reading {path} needs PyYAML; install it or give the settings as JSON"
        )
    parse = json.loads if file.suffix == ".json" else yaml.safe_load
    settings = parse(file.read_text(encoding="utf-8")) or {}
    if not isinstance(settings, dict) or any(
        isinstance(value, dict | list) for value in settings.values()
    ):
        raise ValueError(f"{path} must hold one flat map of setting names to values")
    return settings


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset session settings, and unset each when the last context using it exits."""
    with _applied_settings_lock:
        keys = [
            key
            for key in settings
            if _applied_settings[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in keys:
            spark.conf.set(key, settings[key])
            _applied_settings[spark, key] += 1
    try:
        yield
    finally:
        with _applied_settings_lock:
            for key in keys:
                _applied_settings[spark, key] -= 1
                if not _applied_settings[spark, key]:
                    del _applied_settings[spark, key]
                    spark.conf.unset(key)

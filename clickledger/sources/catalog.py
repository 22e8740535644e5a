"""Register results as SQL views."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from clickledger.sources.store import Snapshot


def register_temp_views(models: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)


def register_catalog_views(
    snapshot: Snapshot, names: Iterable[str], database: str
) -> None:
    """Create a persistent view in `database` for each named snapshot table. Requires fully overwritten tables."""
    for name in names:
        (path,) = snapshot.folders(name)
        view = ".".join(map(_quote_identifier, [*database.split("."), name]))
        snapshot.root.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{_quote_identifier(path)}"
        )


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))

"""SQL names for a lake's tables, such as ``gold.voyage_delay_analysis``, that always show current rows.

Each name is a view on the folders of the table's current version. Spark lists those anew for every
statement, so no session has a file list to refresh, and each write points the view at its version.
"""

from __future__ import annotations

from delaylake.storage.folders import Folder
from delaylake.storage.tables import KeyedTable, Table


class SqlCatalog:
    """Keeps SQL views up to date once enabled. The setting is stored in the lake and shared by all writers."""

    def __init__(self, folder: Folder) -> None:
        self._spark = folder.spark
        self._folder = folder
        self._record = folder / "prefix.json"

    @property
    def prefix(self) -> str | None:
        """The database name prefix, or None if SQL views are not enabled."""
        return (self._record.read_json() or {}).get("prefix")

    def turn_on(self, prefix: str) -> None:
        if self.prefix is None:
            self._record.write_json({"prefix": prefix})
        elif self.prefix != prefix:
            raise ValueError(
                f"the lake already has SQL names, with the prefix {self.prefix!r}"
            )

    def point(self, layer: str, name: str, table: Table | KeyedTable) -> None:
        """Point the view at the table's current version, if SQL views are enabled."""
        if self._record.exists():
            query = (
                _build_current_revisions_sql(table)
                if isinstance(table, KeyedTable)
                else _build_all_rows_sql(table)
            )
            self.define(layer, name, query)

    def define(self, layer: str, name: str, query: str) -> None:
        database = f"`{self.prefix}{layer}`"
        if self._spark.catalog.tableExists(f"{database}.{name}"):
            # Unlike replacing the view, ALTER VIEW never leaves it temporarily missing.
            self._spark.sql(f"ALTER VIEW {database}.{name} AS {query}")
        else:
            sql_args = {"location": (self._folder / layer).qualified_path}
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :location", sql_args
            )
            self._spark.sql(f"CREATE VIEW {database}.{name} AS {query}")


def _build_all_rows_sql(table: Table) -> str:
    if not table.labels():
        null_columns = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in table.schema.items()
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    path_glob = f"{table.current.qualified_path}/[^_]*".replace("`", "``")
    return f"SELECT {', '.join(f'`{name}`' for name in table.schema)} FROM parquet.`{path_glob}`"


def _build_current_revisions_sql(table: KeyedTable) -> str:
    join_key = f"struct({', '.join(table.keys)})"
    return f"""
        WITH revisions AS ({_build_all_rows_sql(table.revisions)})
        SELECT * EXCEPT (revision)
        FROM revisions
        ANTI JOIN (
            SELECT {join_key} AS revised_key, max(revision) AS newest FROM revisions WHERE revision > 0 GROUP BY revised_key
        ) ON {join_key} = revised_key AND revision < newest
    """

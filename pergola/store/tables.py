"""Keyed, versioned tables with merge-on-read upserts on plain Parquet.

An upsert writes only the incoming rows, regardless of table size. Reads merge these deltas into
the base data. While the deltas are small, a read shuffles only the changed keys; otherwise it
shuffles the whole table once, until :meth:`KeyedTable.compact` merges them into the base data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pergola.operators.cleaning import is_complete
from pergola.operators.columns import conform_to_schema, require_columns
from pergola.operators.expectations import RangeRule, enforce_rules
from pergola.operators.latest import get_latest_per_key
from pergola.store.files import StorageRoot, Journal, Record, versioned_path

# Validation policies: strict rejects a write that contains an invalid row, lenient accepts it.
STRICT, LENIENT = "strict", "lenient"

MAX_FOLDERS = 16
MAX_BROADCAST_KEYS = 2_000_000

# (stream name, micro-batch ID)
StreamBatch = tuple[str, int]


@dataclass(frozen=True)
class TableSpec:
    """Definition of a keyed table.

    ``order_by`` holds SQL expressions that resolve duplicate keys: the row with the highest value
    is kept. On a tie, or if ``order_by`` is empty, the last write wins.
    """

    name: str
    version: int
    schema: StructType
    primary_key: tuple[str, ...]
    order_by: tuple[str, ...] = ()
    description: str = ""


class KeyedTable:
    """A stored table that supports a single writer and any number of concurrent readers.

    The latest journal record lists the base directories (``settled``), whose keys are unique, and
    the delta directories (``changes``), whose rows may supersede earlier ones.
    """

    def __init__(self, storage: StorageRoot, name: str, version: int):
        self._folder = storage
        self._data = f"{versioned_path('tables', name, version)}/data"
        self._journal = self.journal(storage, name, version)
        state = self._journal.latest()
        self._greatest: dict[str, Record] = state["greatest"]
        self.spec = TableSpec(
            name,
            version,
            StructType.fromJson(state["schema"]),
            tuple(state["primary_key"]),
            tuple(state["order_by"]),
            state["description"],
        )

    @staticmethod
    def journal(storage: StorageRoot, name: str, version: int) -> Journal:
        path = f"{versioned_path('tables', name, version)}/journal"
        return Journal(storage, path, f"table {name!r}, version {version},")

    @classmethod
    def get_or_create(cls, storage: StorageRoot, spec: TableSpec) -> KeyedTable:
        """Open the table, creating an empty one if it does not exist. An existing table is not modified."""
        journal = cls.journal(storage, spec.name, spec.version)
        if not journal.exists():
            require_columns(spec.schema.names, spec.primary_key)
            definition = {**vars(spec), "schema": spec.schema.jsonValue()}
            empty_state = {
                "settled": [],
                "changes": [],
                "rules": [],
                "policy": LENIENT,
                "streams": {},
                "greatest": {},
            }
            journal.append({**definition, **empty_state}, after=0)
        table = cls(storage, spec.name, spec.version)
        if (table.spec.schema, table.spec.primary_key) != (
            spec.schema,
            tuple(spec.primary_key),
        ):
            raise ValueError(
                f"Table {spec.name!r}, version {spec.version}, exists with other columns or key."
            )
        return table

    def read(self) -> DataFrame:
        """Return the current row for each key. Later writes do not affect the returned DataFrame."""
        return self._read(self._journal.latest())

    def upsert(
        self,
        rows: DataFrame,
        batch: StreamBatch | None = None,
        validate: bool = True,
        distinct_keys: bool = False,
    ) -> None:
        """Insert or fully replace rows by key. A stored row with a higher ``order_by`` value is kept.

        Set ``distinct_keys`` to skip the deduplication shuffle if the keys in ``rows`` are unique.
        """
        rows = conform_to_schema(rows, self.spec.schema)
        if validate:
            self.validate(rows)
        self._add(
            rows if distinct_keys else self._one_per_key(rows),
            batch,
            keys_are_new=False,
        )

    def append(self, rows: DataFrame, batch: StreamBatch | None = None) -> None:
        """Append rows that need no merge on read. The caller must ensure their keys are unique and new."""
        rows = conform_to_schema(rows, self.spec.schema)
        self.validate(rows)
        self._add(rows, batch, keys_are_new=True)

    def insert_new(self, rows: DataFrame, distinct_keys: bool = False) -> None:
        """Insert one row for each new key, leaving existing rows unchanged."""
        rows = conform_to_schema(rows, self.spec.schema)
        key_cols = list(self.spec.primary_key)
        stored_df = self._folder.read_rows(
            _list_data_dirs(self._journal.latest()), self.spec.schema
        ).select(*key_cols)
        self.append(
            (rows if distinct_keys else self._one_per_key(rows)).join(
                stored_df, key_cols, "left_anti"
            )
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, whose keys must be unique."""
        revision, state = self._journal.head()
        base_paths = [self._write(conform_to_schema(rows, self.spec.schema))]
        self._journal.append(
            {**state, "settled": base_paths, "changes": []}, after=revision
        )

    def compact(self) -> None:
        """Merge all deltas into the base data so that reads are plain scans again."""
        revision, state = self._journal.head()
        if state["changes"]:
            self._journal.append(self._compacted(state), after=revision)

    def remove_replaced_data(self) -> None:
        """Delete data written by this run that the table no longer references."""
        self._folder.remove_own(
            self._data, keep=_list_data_dirs(self._journal.latest())
        )

    def unused_folders(self) -> list[str]:
        """Return the data directories, from any run, that the current table state does not reference."""
        return self._folder.others(
            self._data, known=_list_data_dirs(self._journal.latest())
        )

    def has_applied(self, batch: StreamBatch) -> bool:
        """Return whether the micro-batch has already been committed to the table."""
        stream_name, batch_id = batch
        return batch_id <= self._journal.latest()["streams"].get(stream_name, -1)

    def next_number(self, column: str) -> int:
        """Return an integer column's high-water mark plus one, or 0 if no value has been seen.

        Data directories are immutable, so each is scanned once. The next write persists the result.
        """
        paths = _list_data_dirs(self._journal.latest())
        cached = self._greatest.get(column, {"folders": [], "value": None})
        max_value = cached["value"]
        if unscanned_paths := [path for path in paths if path not in cached["folders"]]:
            df = self._folder.read_rows(unscanned_paths, self.spec.schema)
            max_value = df.agg(F.greatest(F.max(column), F.lit(max_value))).first()[0]
            self._greatest[column] = {"folders": paths, "value": max_value}
        return 0 if max_value is None else max_value + 1

    @property
    def revision(self) -> int:
        """The revision number, which increases with every change to the table."""
        return self._journal.head()[0]

    @property
    def rules(self) -> list[RangeRule]:
        return [RangeRule(**rule) for rule in self._journal.latest()["rules"]]

    @property
    def policy(self) -> str:
        return self._journal.latest()["policy"]

    def save_rules(self, rules: Sequence[RangeRule], policy: str = STRICT) -> None:
        """Save validation rules for future writes. Existing rows are not validated."""
        require_columns(self.spec.schema.names, [rule.column for rule in rules])
        if policy not in (STRICT, LENIENT):
            raise ValueError(f"Unknown policy {policy!r}.")
        revision, state = self._journal.head()
        new_state = {**state, "rules": list(map(asdict, rules)), "policy": policy}
        if new_state != state:
            self._journal.append(new_state, after=revision)

    def validate(self, rows: DataFrame) -> None:
        """Under the strict policy, raise ``ValidationError`` if any row violates a saved rule."""
        if self.policy == STRICT:
            enforce_rules(rows, self.rules)

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(
            rows, self.spec.primary_key, list(map(F.expr, self.spec.order_by))
        )

    def _read(self, state: Record) -> DataFrame:
        base_df = self._folder.read_rows(state["settled"], self.spec.schema)
        if not state["changes"]:
            return base_df
        key_cols = list(self.spec.primary_key)
        delta_keys_df = self._folder.read_rows(
            state["changes"], self.spec.schema
        ).select(*key_cols)
        if (state.get("n_changed") or delta_keys_df.count()) > MAX_BROADCAST_KEYS:
            return self._merge(base_df, state["changes"])
        matched_df, unmatched_df = (
            base_df.join(F.broadcast(delta_keys_df), key_cols, how)
            for how in ("left_semi", "left_anti")
        )
        return self._merge(matched_df, state["changes"]).unionByName(unmatched_df)

    def _merge(self, base_df: DataFrame, delta_paths: Sequence[str]) -> DataFrame:
        dfs = [
            base_df,
            *(self._folder.read_rows([path], self.spec.schema) for path in delta_paths),
        ]
        numbered_dfs = (
            df.withColumn("_write_no", F.lit(i)) for i, df in enumerate(dfs)
        )
        order_by = [*map(F.expr, self.spec.order_by), "_write_no"]
        latest_df = get_latest_per_key(
            reduce(DataFrame.unionByName, numbered_dfs), self.spec.primary_key, order_by
        )
        return latest_df.select(*self.spec.schema.names)

    def _add(
        self, rows: DataFrame, batch: StreamBatch | None, keys_are_new: bool
    ) -> None:
        revision, state = self._journal.head()
        if batch:
            if self.has_applied(batch):
                return
            state["streams"].update([batch])
        part = "settled" if keys_are_new or not state["settled"] else "changes"
        state[part].append(self._write(rows))
        if part == "changes":
            state["n_changed"] = self._folder.read_rows(
                state["changes"], self.spec.schema
            ).count()
        if len(state[part]) > MAX_FOLDERS:
            state = self._tidied(state, part)
        state["greatest"].update(self._greatest)
        self._journal.append(state, after=revision)

    def _write(self, rows: DataFrame) -> str:
        key = self.spec.primary_key
        missing_key_error = F.raise_error(
            f"A row for table {self.spec.name} lacks a value in its key {list(key)}."
        )
        validated_key_col = F.when(is_complete(rows, key), F.col(key[0])).otherwise(
            missing_key_error
        )
        return self._folder.write_rows(
            self._data, rows.withColumn(key[0], validated_key_col)
        )

    def _compacted(self, state: Record) -> Record:
        return {**state, "settled": [self._write(self._read(state))], "changes": []}

    def _tidied(self, state: Record, part: str) -> Record:
        """Compact the newest directories, stopping at the first one larger than their combined size.

        A row is rewritten only when its directory doubles in size, so small writes never rewrite the table.
        """
        paths = state[part]
        sizes = list(map(self._folder.size, paths))
        if part == "changes" and sum(sizes) > sum(
            map(self._folder.size, state["settled"])
        ):
            return self._compacted(state)
        start = len(paths) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        if part == "settled":
            merged_df = self._folder.read_rows(paths[start:], self.spec.schema).hint(
                "rebalance"
            )
        else:
            merged_df = self._merge(
                self._folder.read_rows([paths[start]], self.spec.schema),
                paths[start + 1 :],
            )
        return {**state, part: [*paths[:start], self._write(merged_df)]}


def _list_data_dirs(state: Record) -> list[str]:
    return state["settled"] + state["changes"]

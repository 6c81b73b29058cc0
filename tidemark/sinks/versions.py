"""Tables stored as versions: every file is written once, and one step publishes it.

A state of the table is a base, which holds whole rows, and the changes since, each
the rows that one run wrote or deleted.  States are numbered, and so are the folders:

* ``base/state=<n>``     all rows of the table as of state ``n``;
* ``changes/state=<n>``  the rows of one run, with ``_deleted`` for those it removes;
* ``states/state=<n>``   which of these folders make up state ``n``.

The table's catalog entry is a view over the folders of one state.  Replacing that
view is the only step that changes what readers see, and the view also tells which
quarantine and audit rows count.  A reader that opened the table before keeps its
files, as no file is ever written again.

With ``buckets``, each folder is also a catalog table of its own, bucketed by the key.  Rows of
one key then lie in the same bucket of every folder, so Spark resolves and folds
changes without shuffling the base.  Keys must not be null there.

Compaction folds the changes into a new base.  Several states can hold the same
``version`` of the table, which only a run with valid records raises.

Each new state builds on the current one, so jobs that write to one table at the same time
take turns (``VersionedTable.turn``).  Readers never wait.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import merge
from tidemark.sinks import tables
from tidemark.workspace import folders_in, remember, remove_own

DELETED = "_deleted"
_FIELDS = "number int, version int, oldest int, base int, changes array<int>, runs array<int>, commits array<string>"


@dataclass(frozen=True)
class State:
    """What one state of a table consists of."""

    number: int = 0
    version: int = 0
    #: The oldest version that can still be read.
    oldest: int = 1
    base: int | None = None
    changes: list[int] = field(default_factory=list)
    #: States whose quarantine and audit rows count, and the ingest runs that made them.
    runs: list[int] = field(default_factory=list)
    commits: list[str] = field(default_factory=list)


def _name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


class VersionedTable:
    """The versions of table ``name``, stored under ``path`` and unique by ``keys``."""

    def __init__(self, spark: SparkSession, name: str, path: str, keys: Sequence[str], compression: str = "gzip",
                 buckets: int | None = None):
        self.spark, self.name, self.path = spark, name, path.rstrip("/")
        self.keys, self.compression, self.buckets = list(keys), compression, buckets

    def folder(self, kind: str, number: int) -> str:
        return f"{self.path}/{kind}/state={number}"

    def source(self, kind: str, number: int) -> str:
        """What SQL reads a folder by."""
        if not self.buckets:
            return f"parquet.{_name(self.folder(kind, number))}"
        table = self._bucketed(kind, number)
        if not self.spark.catalog.tableExists(table):
            # A catalog that doesn't outlast the session has lost it.
            place, keys = self.folder(kind, number), ", ".join(map(_name, self.keys))
            columns = ", ".join(f"{_name(f.name)} {f.dataType.simpleString()}" for f in self.spark.read.parquet(place).schema)
            tables.ensure_database(self.spark, table)
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
                           f"INTO {self.buckets} BUCKETS LOCATION '{place}'")
        return table

    def _bucketed(self, kind: str, number: int) -> str:
        return f"{self.name}_{kind}_{number}"

    # ---- states ----------------------------------------------------------
    def states(self) -> list[State]:
        """Every state on record, in order: one small row for each run."""
        rows = tables.try_read_parquet(self.spark, f"{self.path}/states", _FIELDS)
        return [] if rows is None else [State(**row.asDict()) for row in rows.drop("state").orderBy("number").collect()]

    def current(self, states: list[State] | None = None) -> State:
        """The state that the catalog's view shows; without a view the last one on record."""
        states = {state.number: state for state in (states or self.states())}
        if self.spark.catalog.tableExists(self.name):
            shown = self._property(self.name, "state")
            if shown is not None:
                return states[int(shown)]
        return states[max(states)] if states else State()

    def _property(self, view: str, key: str) -> str | None:
        return dict(map(tuple, self.spark.sql(f"SHOW TBLPROPERTIES {view}").collect())).get(key)

    @contextmanager
    def turn(self, writer: str, patience: float = 3600) -> Iterator[None]:
        """Wait until no other job is changing the table, and keep others from it until the block ends.

        A catalog creates a view of one name only once, whichever application asks, so the job
        that creates the view ``<table>_turn`` has its turn.  A killed job leaves that view behind
        and goes on when it is started again as the same ``writer``; of one writer, only one job may
        run at a time.  After ``patience`` seconds the wait ends with an error.
        """
        view, end = f"{self.name}_turn", time.monotonic() + patience
        tables.ensure_database(self.spark, self.name)
        while not self._take(view, writer):
            if time.monotonic() > end:
                raise TimeoutError(f"another job holds {view}; if it will never be started again, drop that view")
            time.sleep(0.5)
        try:
            yield
        finally:
            self.spark.sql(f"DROP VIEW IF EXISTS {view}")

    def _take(self, view: str, writer: str) -> bool:
        """Create the view that stands for a turn; False if another writer has it."""
        try:
            self.spark.sql(f"CREATE VIEW {view} TBLPROPERTIES ('writer' = '{writer}') AS SELECT 1 AS taken")
            return True
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS" and not self.spark.catalog.tableExists(view):
                raise
        try:
            return self._property(view, "writer") == writer
        except AnalysisException:
            # Its turn has just ended.
            return False

    def publish(self, state: State) -> None:
        """Make ``state`` the one that readers get."""
        self.record(state)
        self.show(state)

    def record(self, state: State) -> None:
        """Write down what ``state`` consists of, which changes nothing for readers yet."""
        record = self.spark.createDataFrame([tuple(asdict(state).values())], _FIELDS)
        record.coalesce(1).write.mode("overwrite").parquet(self.folder("states", state.number))

    def show(self, state: State) -> None:
        """Replace the catalog's view by one of ``state``; a table without any rows yet has none."""
        if state.base is None and not state.changes:
            return
        tables.ensure_database(self.spark, self.name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('state' = '{state.number}') AS {self.query(state)}")

    # ---- reading ---------------------------------------------------------
    def query(self, state: State) -> str:
        """SQL for the rows of ``state``: those of the base that no change touches, and the last change of each key."""
        types, base, every = self._parts(state)
        if not state.changes:
            return base
        keys = ", ".join(map(_name, self.keys))
        found = ", ".join(f"last.{_name(c)} AS {_name(c)}" for c in types)
        changed = f"SELECT {found} FROM {self._latest(types, every, len(state.changes) == 1)} WHERE NOT last.{DELETED}"
        if base is None:
            return changed
        distinct = "DISTINCT " if len(state.changes) > 1 else ""
        touched = f"(SELECT {distinct}{', '.join(f'{_name(k)} AS _k{i}' for i, k in enumerate(self.keys))} FROM ({every}))"
        # Buckets only match by plain equality.
        equal = "=" if self.buckets else "<=>"
        same = " AND ".join(f"{_name(k)} {equal} _k{i}" for i, k in enumerate(self.keys))
        return f"SELECT {', '.join(map(_name, types))} FROM ({base}) LEFT ANTI JOIN {touched} ON {same} UNION ALL {changed}"

    def _fold_query(self, state: State) -> str:
        """SQL for the same rows as ``query``, which leaves every row of a bucketed base in its bucket."""
        if not self.buckets or state.base is None or not state.changes:
            return self.query(state)
        types, base, every = self._parts(state)
        chosen = ", ".join(f"IF(new.last IS NULL, old.{_name(c)}, new.last.{_name(c)}) AS {_name(c)}" for c in types)
        same = " AND ".join(f"old.{_name(k)} = new.{_name(k)}" for k in self.keys)
        return (f"SELECT {chosen} FROM ({base}) AS old FULL OUTER JOIN {self._latest(types, every, len(state.changes) == 1)} AS new ON {same} "
                f"WHERE NOT coalesce(new.last.{DELETED}, false)")

    def _latest(self, types: dict[str, str], every: str, single: bool) -> str:
        """SQL for the keys of all changes, each with its last one."""
        whole, keys = ", ".join(_name(c) for c in [*types, DELETED]), ", ".join(map(_name, self.keys))
        if single:
            # One run changes a key only once.
            return f"(SELECT {keys}, struct({whole}) AS last FROM ({every}))"
        return f"(SELECT {keys}, max_by(struct({whole}), _state) AS last FROM ({every}) GROUP BY {keys})"

    def _parts(self, state: State) -> tuple[dict[str, str], str | None, str]:
        """The types of all columns, and SQL for the base and for all changes with these columns."""
        places = [self.source("changes", n) for n in state.changes]
        places += [self.source("base", state.base)] if state.base is not None else []
        schemas = {place: self.spark.sql(f"SELECT * FROM {place}").schema for place in places}
        types = {f.name: f.dataType.simpleString() for place in reversed(places) for f in schemas[place] if f.name != DELETED}

        def rows(place: str, *more: str) -> str:
            held = schemas[place].names
            columns = [_name(c) if c in held else f"CAST(NULL AS {kind}) AS {_name(c)}" for c, kind in types.items()]
            return f"SELECT {', '.join([*columns, *more])} FROM {place}"

        base = rows(self.source("base", state.base)) if state.base is not None else None
        every = " UNION ALL ".join(rows(self.source("changes", n), DELETED, f"{n} AS _state") for n in state.changes)
        return types, base, every

    def read(self, state: State | None = None) -> DataFrame | None:
        """The rows of ``state``, by default the current one; None if it has none yet."""
        state = state or self.current()
        return self.spark.sql(self.query(state)) if state.base is not None or state.changes else None

    def versions(self) -> dict[int, State]:
        """A state for each version that can still be read."""
        states = self.states()
        now = self.current(states)
        return {state.version: state for state in states
                if state.number <= now.number and now.oldest <= state.version <= now.version and state.version > 0}

    # ---- writing ---------------------------------------------------------
    def _write(self, kind: str, number: int, rows: DataFrame, in_buckets: bool = False) -> None:
        """Store ``rows`` as a folder; ``in_buckets`` tells that no task holds rows of several buckets."""
        place = remember(self.folder(kind, number))
        if not self.buckets:
            return tables.write_parquet(rows, place, compression=self.compression, mode="overwrite")
        tables.ensure_database(self.spark, self.name)
        if not in_buckets:
            missing = F.raise_error(F.lit(f"{self.name} is bucketed by its key, which must not be null"))
            rows = rows.withColumns({k: F.coalesce(k, missing) for k in self.keys}).repartition(self.buckets, *self.keys)
        (rows.write.mode("overwrite").option("compression", self.compression).option("path", place)
         .bucketBy(self.buckets, *self.keys).sortBy(*self.keys).saveAsTable(self._bucketed(kind, number), format="parquet"))

    def start(self, rows: DataFrame) -> State:
        """Publish the rows that the table starts with, before its first version."""
        self._write("base", 0, rows)
        state = State(base=0)
        self.publish(state)
        return state

    def add(self, rows: DataFrame, deleted: Column | None, commit: str, whole: bool, drop: Sequence[str] = ()) -> State:
        """The state after a run that writes ``rows``, unique by key; ``publish`` makes it visible.

        Rows that are ``deleted`` remove their key, others replace the stored row or
        are added.  The rows are written once, as changes, without the columns to ``drop``;
        if ``whole``, a new base is written from them and the table.
        """
        now = self.current()
        number = now.number + 1
        marked = rows.withColumn(DELETED, F.coalesce(deleted, F.lit(False)) if deleted is not None else F.lit(False))
        rows, marked = rows.drop(*drop), marked.drop(*drop)
        stored = self.read(now)
        if stored is not None:
            merge.check_compatible(stored, rows)
        self._write("changes", number, marked)
        state = replace(now, number=number, version=now.version + 1, changes=[*now.changes, number],
                        runs=[*now.runs, number], commits=[*now.commits, commit])
        return self._folded(state) if whole else state

    def unchanged(self, commit: str) -> State:
        """The state after a run without valid records: the same rows, and one more run."""
        now = self.current()
        number = now.number + 1
        return replace(now, number=number, runs=[*now.runs, number], commits=[*now.commits, commit])

    def _folded(self, state: State) -> State:
        aligned = self.buckets is not None and state.base is not None and bool(state.changes)
        self._write("base", state.number, self.spark.sql(self._fold_query(state)), aligned)
        return replace(state, base=state.number, changes=[])

    def compact(self) -> State:
        """Fold all changes into a new base; the table's rows stay as they are."""
        now = self.current()
        if now.changes:
            now = self._folded(replace(now, number=now.number + 1))
            self.publish(now)
        return now

    def undo(self, commit: str) -> State:
        """Go back to the state before the last version, which ``commit`` must have made."""
        now = self.current()
        if not now.commits or now.commits[-1] != commit:
            raise ValueError(f"{commit} is not the last run that changed {self.name}")
        readable = [s for s in self.states() if s.number < now.number and (s.version >= now.oldest or now.oldest == 1)]
        before = [s for s in readable if s.commits == now.commits[:-1]]
        if not before:
            raise ValueError(f"the state before {commit} is gone")
        state = replace(before[-1], number=now.number + 1, oldest=now.oldest)
        if state.base is None and not state.changes:
            # Nothing was stored before: the table keeps its columns and loses its rows.
            self._write("base", state.number, self.read(now).limit(0))
            state = replace(state, base=state.number)
        self.publish(state)
        return state

    def erase(self, keys: DataFrame) -> list[str]:
        """Take the rows with these ``keys`` out of the table for good: no earlier version stays readable.

        Returns the folders that still hold them because another process wrote them, for
        whoever looks after the store.
        """
        now = self.current()
        state = replace(now, number=now.number + 1, version=now.version + 1, oldest=now.version + 1, base=now.number + 1, changes=[])
        self._write("base", state.number, merge.delete_keys(self.read(now), keys, self.keys))
        self.publish(state)
        return self.clean()

    # ---- clean-up --------------------------------------------------------
    def unneeded(self) -> list[str]:
        """Folders that no version which can still be read needs."""
        now = self.current()
        needed = [*self.versions().values(), now]
        held = {self.folder("base", s.base) for s in needed} | {self.folder("changes", n) for s in needed for n in s.changes}
        # A state after the current one may be about to be published.
        ready = {self.folder(kind, now.number + 1) for kind in ("base", "changes")}
        found = {f"{self.path}/{kind}/{name}" for kind in ("base", "changes") for name in folders_in(self.spark, f"{self.path}/{kind}")}
        return sorted(found - held - ready)

    def keep_newest(self, count: int) -> list[str]:
        """Give up all but the newest ``count`` versions, and ``clean``."""
        now = self.current()
        oldest = max(now.oldest, now.version - count + 1)
        if oldest > now.oldest:
            self.publish(replace(now, number=now.number + 1, oldest=oldest))
        return self.clean()

    def clean(self) -> list[str]:
        """Remove folders that no readable version needs if this process wrote them.

        The others are returned, for whoever looks after the store.
        """
        left = []
        for place in self.unneeded():
            if not remove_own(self.spark, place):
                left.append(place)
            elif self.buckets:
                kind, number = place.removeprefix(f"{self.path}/").split("/state=")
                self.spark.sql(f"DROP TABLE IF EXISTS {self._bucketed(kind, int(number))}")
        return left


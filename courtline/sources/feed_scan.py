"""Feed scan: fetch API responses for a range of dates as a Spark data source.

``spark.read.format("courtline_feed")`` yields one row per API call with the
same columns as the landed ``feed_responses`` table, so everything
downstream (acceptance, rejects, records) runs unchanged on fresh fetches.

Each (dataset, date) is one API call, made on an executor;
``fixtures`` and ``odds`` are fetched by date, ``players`` only when a
player key is given.  A failed call becomes a row with its HTTP status (or
none) and error text, so one failing dataset never stops the others.
``maxPartitions`` caps how many calls run at once, to respect feed quotas.

``spark.readStream.format("courtline_feed")`` is the same scan as a source
that can stop and resume.  Its offsets say, for each dataset, up to which
date it has been asked for, so a restarted stream goes on after the last
date that it finished, and a later ``end`` adds the new dates only.

Options: ``start`` and ``end`` (ISO dates, inclusive), ``datasets``
(comma list, default ``fixtures,odds``), ``tournamentKey``, ``playerKey``,
``endpoint`` (an ``http(s)://`` URL; ``file://<folder>`` of recorded bodies
laid out as ``<folder>/<dataset>/<date>.json``; or ``recorded://<folder>``
of whole responses, stored as Parquet by ``dataset`` and ``feed_date``),
``apiKeyEnv`` (name of the environment variable holding the key on the
executors) or ``secretKey`` (the key itself), ``timeout`` in seconds
(default 20).  The key is replaced by ``***`` in every body.
"""

from __future__ import annotations

import datetime as dt
import os
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

RESPONSE_SCHEMA = (
    "response_id bigint, dataset string, feed_date date, req_tournament_key string, req_player_key string, "
    "fetched_at timestamp, http_status int, body string"
)

# API method fetched for each dataset.
DATASET_METHODS = {"fixtures": "get_fixtures", "odds": "get_odds", "players": "get_players"}


class FeedCalls(InputPartition):
    """The API calls one task makes, one after another: ``(response_id, dataset, day)`` each."""

    def __init__(self, index: int, calls: list[tuple[int, str, dt.date | None]]):
        super().__init__(index)
        self.calls = calls


class FeedScan(DataSource):
    """Data source ``courtline_feed``: one row per feed API call."""

    @classmethod
    def name(cls) -> str:
        return "courtline_feed"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedReader(dict(self.options))

    def streamReader(self, schema) -> DataSourceStreamReader:
        return FeedStreamReader(dict(self.options))


def _dates(options: dict) -> list[dt.date]:
    start = dt.date.fromisoformat(options["start"])
    end = dt.date.fromisoformat(options.get("end", options["start"]))
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def _datasets(options: dict) -> list[str]:
    return [d.strip() for d in options.get("datasets", "fixtures,odds").split(",") if d.strip()]


def _dealt(calls: list[tuple[int, str, dt.date | None]], options: dict) -> list[FeedCalls]:
    """The calls dealt out to as many tasks as may run at once."""
    limit = int(options.get("maxpartitions", "0")) or len(calls) or 1
    return [FeedCalls(i, calls[i::limit]) for i in range(min(limit, max(len(calls), 1)))]


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = {k.lower(): v for k, v in options.items()}

    def partitions(self) -> list[FeedCalls]:
        calls = []
        for dataset in _datasets(self.options):
            if dataset == "players":
                if self.options.get("playerkey"):
                    calls.append((dataset, None))
                continue
            calls.extend((dataset, day) for day in _dates(self.options))
        return _dealt([(i + 1, ds, day) for i, (ds, day) in enumerate(calls)], self.options)

    def read(self, partition: FeedCalls) -> Iterator[tuple]:
        return answers(self.options, partition.calls)


class FeedStreamReader(DataSourceStreamReader):
    """The scan as a stream; every dataset is asked for by date."""

    def __init__(self, options: dict):
        self.options = {k.lower(): v for k, v in options.items()}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return {dataset: _dates(self.options)[-1].isoformat() for dataset in _datasets(self.options)}

    def partitions(self, start: dict, end: dict) -> list[FeedCalls]:
        calls = []
        for place, dataset in enumerate(_datasets(self.options)):
            due = [day for day in _dates(self.options) if start.get(dataset, "") < day.isoformat() <= end.get(dataset, "")]
            calls.extend((day.toordinal() * 10 + place, dataset, day) for day in due)
        return _dealt(calls, self.options)

    def read(self, partition: FeedCalls) -> Iterator[tuple]:
        return answers(self.options, partition.calls)


def answers(opts: dict, calls: list[tuple[int, str, dt.date | None]]) -> Iterator[tuple]:
    """The responses to some calls, one call after another."""
    tournament, player = opts.get("tournamentkey"), opts.get("playerkey")
    key = opts.get("secretkey") or os.environ.get(opts.get("apikeyenv", ""), "")
    for response_id, dataset, day in calls:
        if opts.get("endpoint", "").startswith("recorded://"):
            yield from recorded(opts["endpoint"][len("recorded://") :], dataset, day, key)
            continue
        status, body = fetch(opts, dataset, day, tournament, player, key)
        fetched_at = dt.datetime.now(dt.timezone.utc)
        yield (response_id, dataset, day or dt.date.fromisoformat(opts["start"]), tournament, player, fetched_at, status, _without_key(body, key))


def recorded(folder: str, dataset: str, day: dt.date, key: str) -> Iterator[tuple]:
    """The responses recorded for a dataset and date, as they were given."""
    place = os.path.join(folder, f"dataset={dataset}", f"feed_date={day.isoformat()}")
    for name in sorted(os.listdir(place)) if os.path.isdir(place) else []:
        if name.endswith(".parquet"):
            stored = pq.ParquetFile(os.path.join(place, name), coerce_int96_timestamp_unit="us")
            for batch in stored.iter_batches(batch_size=100):
                for r in batch.to_pylist():
                    yield (
                        r["response_id"],
                        dataset,
                        day,
                        r["req_tournament_key"],
                        r["req_player_key"],
                        r["fetched_at"].replace(tzinfo=dt.timezone.utc),
                        r["http_status"],
                        _without_key(r["body"], key),
                    )


def fetch(opts: dict, dataset: str, day: dt.date | None, tournament: str | None, player: str | None, key: str):
    """One API call: ``(http_status, body)``; failures come back as a status and error text, never raised."""
    endpoint = opts.get("endpoint", "")
    if endpoint.startswith("file://"):
        name = day.isoformat() if day is not None else f"player-{player}"
        path = os.path.join(endpoint[len("file://") :], dataset, f"{name}.json")
        if not os.path.exists(path):
            return 404, ""
        with open(path, encoding="utf-8") as f:
            return 200, f.read()
    params = {"method": DATASET_METHODS[dataset], "APIkey": key}
    if day is not None:
        params.update(date_start=day.isoformat(), date_stop=day.isoformat())
    if tournament:
        params["tournament_key"] = tournament
    if player:
        params["player_key"] = player
    url = endpoint + ("&" if "?" in endpoint else "?") + urllib.parse.urlencode(params)
    try:
        with urllib.request.urlopen(url, timeout=float(opts.get("timeout", "20"))) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, OSError, ValueError) as err:
        return None, f"{type(err).__name__}: {err}"


def _without_key(text: str | None, key: str) -> str | None:
    return text.replace(key, "***") if key and text else text


def register(spark) -> None:
    """Make ``spark.read.format("courtline_feed")`` available in this session."""
    spark.dataSource.register(FeedScan)


# Ship this module's code with the job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

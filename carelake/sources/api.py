"""A paged JSON API as a Spark data source: pages are fetched on the executors.

Each dataset (one per data year) is split into ``stripes``: stripe k of n requests pages
k, k + n, k + 2n, ... by offset and size, and stops at its first short or empty page. A
failed request is retried with backoff; a page that never succeeds fails the read (rather
than silently ending the year). Records are returned with the declared schema, so fields
missing from a record are NULL instead of dropping a column.
"""

from __future__ import annotations

import json
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

# A page function: (dataset_id, offset, size) -> list of record dicts.
PageFn = Callable[[str, int, int], list]


class PageFetchError(RuntimeError):
    """A page that kept failing after all retries."""


def http_pages(base_url: str, timeout: float = 60.0) -> PageFn:
    """Pages from ``{base_url}/{dataset_id}/data?offset=..&size=..`` as JSON arrays."""

    def fetch(dataset_id: str, offset: int, size: int) -> list:
        q = urllib.parse.urlencode({"offset": offset, "size": size})
        with urllib.request.urlopen(f"{base_url.rstrip('/')}/{dataset_id}/data?{q}", timeout=timeout) as r:
            body = json.loads(r.read().decode("utf-8"))
        if not isinstance(body, list):
            raise ValueError("page body is not a JSON array")
        return body

    return fetch


class _StripePartition(InputPartition):
    def __init__(self, dataset_id: str, year: int, stripe: int, stripes: int):
        super().__init__((dataset_id, year, stripe, stripes))
        self.dataset_id, self.year, self.stripe, self.stripes = dataset_id, year, stripe, stripes


class PagedApiReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict, page_fn: PageFn | None):
        self.schema = schema
        self.datasets = json.loads(options["datasets"])  # {"dataset_id": year, ...}
        self.page_size = int(options.get("page_size", "10000"))
        self.stripes = int(options.get("stripes", "4"))
        self.retries = int(options.get("retries", "3"))
        self.backoff = float(options.get("backoff_seconds", "1.0"))
        self.page_fn = page_fn or http_pages(options["url"], float(options.get("timeout", "60")))

    def partitions(self):
        return [
            _StripePartition(ds, int(year), k, self.stripes) for ds, year in sorted(self.datasets.items()) for k in range(self.stripes)
        ]

    def _page(self, dataset_id: str, offset: int) -> list:
        for attempt in range(self.retries + 1):
            try:
                return self.page_fn(dataset_id, offset, self.page_size)
            except Exception as e:
                if attempt == self.retries:
                    raise PageFetchError(f"{dataset_id} offset {offset}: {e}") from e
                time.sleep(self.backoff * (2**attempt))
        return []

    def read(self, partition: _StripePartition) -> Iterator[tuple]:
        names = [f.name for f in self.schema.fields if f.name != "year"]
        page = partition.stripe
        while True:
            records = self._page(partition.dataset_id, page * self.page_size)
            for rec in records:
                low = {str(k).lower(): v for k, v in rec.items()}
                values = []
                for n in names:
                    v = low.get(n)
                    values.append(None if v is None or v == "" else str(v))
                yield (*values, partition.year)
            if len(records) < self.page_size:
                return
            page += partition.stripes


class PagedApiDataSource(DataSource):
    """Options: ``datasets`` (JSON object of dataset id -> year), ``page_size``, ``stripes``,
    ``retries``, ``backoff_seconds`` and ``url`` (for the HTTP page function)."""

    page_fn: PageFn | None = None

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        from carelake.schema import API_RECORD_COLUMNS

        return ", ".join(f"{c} string" for c in API_RECORD_COLUMNS) + ", year int"

    def reader(self, schema: StructType) -> DataSourceReader:
        return PagedApiReader(schema, self.options, type(self).page_fn)


def paged_api_scan(spark, datasets: dict, page_size: int = 10000, stripes: int = 4, page_fn: PageFn | None = None, **options):
    """Records of every dataset as a DataFrame; pages are requested by the executors."""
    source = PagedApiDataSource
    if page_fn is not None:
        source = type("InjectedPagedApi", (PagedApiDataSource,), {"page_fn": staticmethod(page_fn)})
    spark.dataSource.register(source)
    reader = spark.read.format("paged_api").option("datasets", json.dumps(datasets))
    reader = reader.option("page_size", str(page_size)).option("stripes", str(stripes))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()

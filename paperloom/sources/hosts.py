"""Download sources: a live HTTP host or a table of recorded responses."""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from paperloom.operators.ranking import first_per_group
from paperloom.operators.skew import HotKeys

_RESPONSE_SCHEMA = pa.schema(
    [
        ("attempt", pa.int32()),
        ("http_status", pa.int32()),
        ("fault", pa.string()),
        ("body", pa.binary()),
    ]
)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per URL, and wait times in seconds. The n-th failure backs off for n times ``backoff``,
    unless it is the final attempt; a success waits ``delay`` before the next URL."""

    attempts: int = 3
    backoff: float = 2.0
    delay: float = 3.0
    timeout: float = 60.0


class Host(Protocol):
    policy: RetryPolicy
    # Maximum number of downloads to repeat after an interrupted run; None if repeating them is cheap.
    wave_size: int | None

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add the response for each row's ``url``: the first successful attempt, otherwise the last attempt.

        The new columns are attempt, http_status, fault and body; all are null if there is no response.
        """


def is_successful_response() -> Column:
    """Match responses with status 200, no fault and a body, which excludes truncated bodies and error pages."""
    return F.expr("http_status <=> 200 AND fault IS NULL AND body IS NOT NULL")


@dataclass(frozen=True)
class RecordedHost:
    """Replays responses by joining against a table like ``fetch_responses``, without any delays."""

    responses: DataFrame
    policy: RetryPolicy = RetryPolicy()
    wave_size: int | None = None

    def answer(self, requests: DataFrame) -> DataFrame:
        max_attempts = self.policy.attempts
        candidate_responses = (
            self.responses.where(f"attempt <= {max_attempts}")
            .where(is_successful_response() | F.expr(f"attempt = {max_attempts}"))
            .selectExpr("pdf_url AS url", *_RESPONSE_SCHEMA.names)
            .join(requests.select("url").distinct(), "url", "left_semi")
        )
        final_responses = first_per_group(candidate_responses, ["url"], ["attempt"])
        return HotKeys.find(requests, "url").join(requests, final_responses, "left")

    def documents(self) -> DataFrame:
        """Return the ``pdf_url`` and ``content`` of every document that would download successfully."""
        successful = self.responses.where(f"attempt <= {self.policy.attempts}").where(
            is_successful_response()
        )
        return first_per_group(successful, ["pdf_url"], ["attempt"]).selectExpr(
            "pdf_url", "body AS content"
        )


def http_session() -> Any:
    import requests

    return requests.Session()


@dataclass(frozen=True)
class HttpHost:
    """Downloads over HTTP in ``connections`` tasks, each with its own session and throttling.

    Each task waits at least the policy's ``delay`` after every request, regardless of the outcome.
    The request rate scales with ``connections``; use 1 for a rate-limited host. A recomputed task
    repeats its requests, so callers should materialize the responses before using them.
    """

    policy: RetryPolicy = RetryPolicy()
    connections: int = 8
    wave_size: int | None = 10_000
    headers: Mapping[str, str] = field(
        default_factory=lambda: {"User-Agent": "paperloom/0.1"}
    )
    new_session: Callable[[], Any] = http_session
    sleep: Callable[[float], None] = time.sleep

    def answer(self, requests: DataFrame) -> DataFrame:
        schema = StructType(
            requests.schema.fields + from_arrow_schema(_RESPONSE_SCHEMA).fields
        )
        partitioned = requests.repartition(
            max(1, self.connections)
        ).sortWithinPartitions("url")
        return partitioned.mapInArrow(self._answer_batches, schema)

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch consecutive duplicate URLs once. Yield single-row batches to keep only one document in memory."""
        last_url = None
        response = pa.RecordBatch.from_pylist([{}], _RESPONSE_SCHEMA)
        with self.new_session() as session:
            for batch in batches:
                for row_index, url in enumerate(batch["url"].to_pylist()):
                    if url != last_url:
                        last_url, response = url, pa.RecordBatch.from_pylist(
                            [self._download(session, url)], _RESPONSE_SCHEMA
                        )
                    yield pa.record_batch(
                        batch.slice(row_index, 1).columns + response.columns,
                        batch.schema.names + _RESPONSE_SCHEMA.names,
                    )

    def _download(self, session: Any, url: str | None) -> dict:
        response = {}
        if url is None:
            return response
        for attempt in range(1, self.policy.attempts + 1):
            response = {"attempt": attempt, **self._get(session, url)}
            is_final_attempt = "body" in response or attempt == self.policy.attempts
            self.sleep(
                max(
                    self.policy.delay,
                    0 if is_final_attempt else self.policy.backoff * attempt,
                )
            )
            if is_final_attempt:
                break
        return response

    def _get(self, session: Any, url: str) -> dict:
        try:
            response = session.get(
                url, headers=dict(self.headers), timeout=self.policy.timeout
            )
        except ValueError:
            return {"fault": "bad_url"}
        except OSError as error:
            return {
                "fault": "timeout" if "Timeout" in type(error).__name__ else "reset"
            }
        if response.status_code != 200:
            return {"http_status": response.status_code}
        return {"http_status": 200, "body": response.content}

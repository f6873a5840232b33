"""Connection settings and HTTP transport for the scoring service."""

from __future__ import annotations

import hashlib
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

# Posts a request: (url, headers, body, timeout in seconds) -> (HTTP status, response body).
# It runs on the executors, so it must be picklable.
Transport = Callable[[str, Mapping[str, str], str, float], tuple[int, str]]

ATTEMPT_HEADER = "X-Attempt"


class ScoringError(RuntimeError):
    """Raised when the service cannot be called or does not score every batch."""


class CallResult(NamedTuple):
    """The result of one call. If no response was received, only ``transport_error`` is set."""

    latency_ms: int | None = None
    http_status: int | None = None
    transport_error: str | None = None
    body: str | None = None

    def __str__(self) -> str:
        if self.http_status is None:
            return f"no answer, {self.transport_error}"
        excerpt = f", {(self.body or '')[:200]!r}" if self.http_status >= 400 else ""
        return f"status {self.http_status}{excerpt}"


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Disables redirects, which would leak the API key to another URL."""

    def redirect_request(self, *_args: object) -> None:
        return None


def http_post(
    url: str, headers: Mapping[str, str], body: str, timeout: float
) -> tuple[int, str]:
    """Send a POST request and return the status and response body (the default transport)."""
    request = urllib.request.Request(url, body.encode(), dict(headers), method="POST")
    try:
        response = urllib.request.build_opener(_NoRedirectHandler).open(
            request, timeout=timeout
        )
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class ScoringService:
    """Endpoint and credentials for the scoring service.

    The API key is sent only in the request header. It never appears in a ``repr``, query plan or
    stored column.
    """

    endpoint: str
    api_key: str | None = field(repr=False)
    conversion_type: str = "default"
    timeout_seconds: float = 30
    transport: Transport = http_post

    def __post_init__(self) -> None:
        if not self.api_key:
            raise ScoringError("the scoring service needs an API key")
        if not self.api_key.isprintable():
            raise ScoringError(
                "the API key holds a line break or another control character"
            )

    @property
    def url(self) -> str:
        separator = "&" if "?" in self.endpoint else "?"
        query = urllib.parse.urlencode({"conv_type_id": self.conversion_type})
        return f"{self.endpoint}{separator}{query}"

    def call(self, body: str, attempt: int = 1) -> CallResult:
        """Post one request. Failures are returned, not raised, so that they can be logged."""
        headers = {
            "Content-Type": "application/json",
            "x-api-key": self.api_key,
            "Idempotency-Key": hashlib.sha256(body.encode()).hexdigest(),
            ATTEMPT_HEADER: str(attempt),
        }
        start = time.monotonic()
        try:
            status, text = self.transport(self.url, headers, body, self.timeout_seconds)
        except Exception as error:
            return CallResult(
                transport_error=self._redact(f"{type(error).__name__}: {error}")
            )
        return CallResult(
            round(1000 * (time.monotonic() - start)), status, None, self._redact(text)
        )

    def _redact(self, text: str | None) -> str | None:
        """Redact whole-word matches of the API key. Matches within longer words are coincidental."""
        if not text or self.api_key not in text:
            return text
        return re.sub(rf"(?<!\w){re.escape(self.api_key)}(?!\w)", "[key]", text)

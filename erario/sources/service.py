"""Client for the paginated API that serves the agency registry and expenses."""

import http.client
import os
import time
import urllib.error
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol, Self
from urllib.parse import urlencode

# API endpoints, API key header and maximum page size.
REGISTRY_ENDPOINT = "orgaos-siafi"
EXPENSE_ENDPOINT = "despesas/por-orgao"
KEY_HEADER = "chave-api-dados"
PAGE_SIZE = 500

Response = tuple[int | None, str | None]


def is_success(status: int | None) -> bool:
    """Return whether a response was received with a non-error status."""
    return status is not None and status < http.HTTPStatus.BAD_REQUEST


class ApiClient(Protocol):
    """A picklable client that returns a status and body for each request."""

    def get(self, endpoint: str, parameters: Mapping[str, str]) -> Response:
        """Return ``(status, body)`` for a request; both are None if no response was received."""


@dataclass(frozen=True)
class HttpApiClient:
    """An HTTP client that waits ``pause_seconds`` before each request to respect the rate limit."""

    base_url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 30
    pause_seconds: float = 0

    @classmethod
    def from_environment(
        cls, pause_seconds: float = 0, environment: Mapping[str, str] = os.environ
    ) -> Self:
        """Create a client from ``ERARIO_API_URL`` and ``ERARIO_API_KEY``."""
        missing = [
            name
            for name in ("ERARIO_API_URL", "ERARIO_API_KEY")
            if not environment.get(name)
        ]
        if missing:
            raise ValueError(f"set {' and '.join(missing)} to reach the service")
        url = environment["ERARIO_API_URL"]
        api_key = environment["ERARIO_API_KEY"]
        return cls(url, api_key, pause_seconds=pause_seconds)

    def get(self, endpoint: str, parameters: Mapping[str, str]) -> Response:
        """Send a GET request. Failures are returned rather than raised so they can be persisted."""
        time.sleep(self.pause_seconds)
        url = f"{self.base_url.rstrip('/')}/{endpoint}?{urlencode(parameters)}"
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        request.add_unredirected_header(KEY_HEADER, self.api_key)
        try:
            with self._open(request) as response:
                return response.status, response.read().decode(
                    "utf-8", errors="replace"
                )
        except (OSError, http.client.HTTPException):
            return None, None

    def _open(self, request: urllib.request.Request):
        try:
            return urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as error_response:
            return error_response

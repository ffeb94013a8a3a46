"""HTTP clients for the two remote services. They run in tasks and return a response's body as it came."""

import base64
import json
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from sunloom.sources.irradiance import VARIABLES

TIMEOUT_SECONDS = 60
TOKEN_LIFE_SECONDS = 3_600


@dataclass(frozen=True)
class ServiceCall:
    """One request for a grid's whole UTC days. Only the weather service takes an endpoint and sites."""

    grid_id: int
    first_day: date
    last_day: date
    endpoint: str | None = None
    latitudes: Sequence[float] | None = None
    longitudes: Sequence[float] | None = None


# A service raises OSError when a call fails.
Service = Callable[[ServiceCall], bytes]


@dataclass(frozen=True)
class WeatherService:
    """The irradiance service, with the URL of each endpoint: ``forecast`` and ``archive``."""

    urls: Mapping[str, str]

    def __call__(self, call: ServiceCall) -> bytes:
        # The query parameters that the weather service expects.
        query = {
            "latitude": _join_with_commas(call.latitudes),
            "longitude": _join_with_commas(call.longitudes),
            "hourly": _join_with_commas(VARIABLES.values()),
            "start_date": call.first_day,
            "end_date": call.last_day,
            "timezone": "UTC",
        }
        return _send_request(
            Request(f"{self.urls[call.endpoint]}?{urlencode(query, safe=',')}")
        )


@dataclass
class GenerationService:
    """The generation service, behind OAuth 2 client credentials. ``data_url`` may contain ``{grid_id}``.

    Each task gets its own token and keeps it until shortly before it expires, or until it is refused.
    """

    data_url: str
    token_url: str
    client_id: str
    client_secret: str = field(repr=False)
    _token: str = field(default="", init=False, repr=False)
    _renew_at: float = field(default=0.0, init=False, repr=False)

    def __call__(self, call: ServiceCall) -> bytes:
        period = {
            "start_date": call.first_day,
            "end_date": call.last_day + timedelta(days=1),
        }
        query = urlencode(
            {name: f"{day}T00:00:00+00:00" for name, day in period.items()}
        )
        request = Request(f"{self.data_url.format(grid_id=call.grid_id)}?{query}")
        request.add_unredirected_header(
            "Authorization", f"Bearer {self._current_token()}"
        )
        try:
            return _send_request(request)
        except HTTPError as error:
            if error.code == HTTPStatus.UNAUTHORIZED:
                self._renew_at = 0.0
            raise

    def _current_token(self) -> str:
        if time.time() >= self._renew_at:
            request = Request(self.token_url, data=b"grant_type=client_credentials")
            login = base64.b64encode(f"{self.client_id}:{self.client_secret}".encode())
            request.add_unredirected_header("Authorization", f"Basic {login.decode()}")
            try:
                grant = json.loads(_send_request(request))
                self._token = grant["access_token"]
            except (ValueError, KeyError) as error:
                raise PermissionError(
                    "the generation service granted no token"
                ) from error
            self._renew_at = (
                time.time()
                + grant.get("expires_in", TOKEN_LIFE_SECONDS)
                - TIMEOUT_SECONDS
            )
        return self._token


def _join_with_commas(values) -> str:
    return ",".join(str(value) for value in values)


def _send_request(request: Request) -> bytes:
    request.add_header("Accept", "application/json")
    with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
        return response.read()

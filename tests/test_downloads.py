"""Tests for the downloader and its HTTP clients. All URLs, credentials and responses are fake."""

import io
import json
from datetime import date
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from sunloom.sources import services
from sunloom.sources.services import ServiceCall, GenerationService, WeatherService
from tests.support import utc

NOW = utc("2026-01-20T08:00")
CALL = ServiceCall(
    7, date(2026, 1, 14), date(2026, 1, 15), "archive", [44.0, 48.5], [4.0, -2.0]
)


@pytest.fixture
def wire(monkeypatch):
    """Mock ``urlopen`` to return or raise the queued ``responses`` in order and record requests in ``sent_requests``."""
    sent_requests, responses = [], []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        response = responses.pop(0)
        if isinstance(response, Exception):
            raise response
        return io.BytesIO(response)

    monkeypatch.setattr(services, "urlopen", fake_urlopen)
    return sent_requests, responses


def query_params(request) -> dict:
    return dict(parse_qsl(urlsplit(request.full_url).query))


def test_weather_request_includes_site_coordinates_and_utc_timezone(wire):
    sent_requests, responses = wire
    responses.append(b"[]")
    assert WeatherService({"archive": "https://weather.invalid/old"})(CALL) == b"[]"
    expected = {
        "latitude": "44.0,48.5",
        "longitude": "4.0,-2.0",
        "end_date": "2026-01-15",
        "timezone": "UTC",
    }
    assert sent_requests[0].full_url.startswith("https://weather.invalid/old?")
    assert query_params(sent_requests[0]).items() >= expected.items()


def test_access_token_is_cached_until_rejected(wire):
    sent_requests, responses = wire
    auth_error = HTTPError("https://grid.invalid/7", 401, "expired", None, None)
    responses += [
        b'{"access_token": "one"}',
        b"a",
        auth_error,
        b'{"access_token": "two"}',
        b"b",
    ]
    service = GenerationService(
        "https://grid.invalid/{grid_id}",
        "https://grid.invalid/token",
        "id",
        "not-a-secret",
    )
    assert service(CALL) == b"a"
    with pytest.raises(HTTPError):
        service(CALL)
    assert service(CALL) == b"b"

    data_requests = [
        request
        for request in sent_requests
        if request.full_url.startswith("https://grid.invalid/7?")
    ]
    assert [request.get_header("Authorization") for request in data_requests] == [
        "Bearer one",
        "Bearer one",
        "Bearer two",
    ]
    assert query_params(data_requests[0]) == {
        "start_date": "2026-01-14T00:00:00+00:00",
        "end_date": "2026-01-16T00:00:00+00:00",
    }
    assert "not-a-secret" not in repr(service)


def test_response_without_token_raises_permission_error(wire):
    wire[1].append(b'{"error": "invalid_client"}')
    with pytest.raises(PermissionError):
        GenerationService(
            "https://grid.invalid", "https://grid.invalid/token", "id", "not-a-secret"
        )(CALL)

"""Tests for fetching loan endpoints. URLs and responses are synthetic; no socket is opened."""

import http.client
import io
from types import SimpleNamespace

import pytest
from cardlens.sources.endpoints import http_get
from tests.helpers import frame


@pytest.fixture
def wire(monkeypatch):
    """Mock the HTTP socket, recording request bytes in ``sent`` and responding with ``answer``."""
    transport = SimpleNamespace(sent=[], answer=b"")

    def fake_connect(connection):
        connection.sock = SimpleNamespace(
            sendall=transport.sent.append,
            makefile=lambda _: io.BytesIO(transport.answer),
            close=lambda: None,
        )

    monkeypatch.setattr(http.client.HTTPConnection, "connect", fake_connect)
    return transport


def test_get_sends_headers_and_decodes_body(wire):
    wire.answer = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/plain; charset=latin-1\r\n\r\n\xe9"
    )
    assert http_get(
        {"url": "http://loans.example/1", "headers": [("X-Page", "7")]}
    ) == (200, "é")
    assert b"X-Page: 7" in wire.sent[0]


def test_get_returns_status_and_body_on_http_error(wire):
    wire.answer = b"HTTP/1.1 404 Not Found\r\n\r\nno such page"
    assert http_get({"url": "http://loans.example/1"}) == (404, "no such page")


def test_get_rejects_local_file_urls():
    with pytest.raises(ValueError):
        http_get({"url": f"file://{__file__}"})

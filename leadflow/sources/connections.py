"""HTTP transport with connection pooling."""

from __future__ import annotations

import base64
import http.client
import selectors
import ssl
import threading
import urllib.request
from urllib.parse import unquote, urlsplit


class ConnectionPool:
    """Connection pool for a single server, with one keep-alive connection per thread and a shared TLS context.

    Honours the standard proxy environment variables. Redirects are not followed, because that would
    drop the lead payload and leak credentials.
    """

    def __init__(self, url: str) -> None:
        self._server = urlsplit(url)
        self._tls = (
            ssl.create_default_context() if self._server.scheme == "https" else None
        )
        proxy = urllib.request.getproxies().get(self._server.scheme)
        is_direct = not proxy or urllib.request.proxy_bypass(self._server.netloc)
        self._proxy = (
            None if is_direct else urlsplit(proxy if "//" in proxy else f"//{proxy}")
        )
        self._by_thread: dict[int, http.client.HTTPConnection] = {}

    def __call__(
        self, request: urllib.request.Request, timeout: float
    ) -> tuple[int, bytes]:
        if not (connection := self._by_thread.get(threading.get_ident())):
            connection = self._by_thread[threading.get_ident()] = self._connect(timeout)
        elif _is_connection_dropped(connection):
            connection.close()
        target = request.selector or "/"
        headers = dict(request.header_items())
        if self._proxy and not self._tls:
            target = request.full_url
            headers = headers | self._proxy_login()
        try:
            connection.request(request.get_method(), target, request.data, headers)
            response = connection.getresponse()
            return response.status, response.read()
        except Exception:
            # A closed connection reconnects automatically on the next request.
            connection.close()
            raise

    def close(self) -> None:
        """Close all connections."""
        for connection in self._by_thread.values():
            connection.close()

    def _connect(self, timeout: float) -> http.client.HTTPConnection:
        address = (self._proxy or self._server).netloc.rpartition("@")[2]
        if not self._tls:
            return http.client.HTTPConnection(address, timeout=timeout)
        connection = http.client.HTTPSConnection(
            address, timeout=timeout, context=self._tls
        )
        if self._proxy:
            connection.set_tunnel(self._server.netloc, headers=self._proxy_login())
        return connection

    def _proxy_login(self) -> dict[str, str]:
        userinfo = unquote(self._proxy.netloc.rpartition("@")[0])
        return (
            {
                "Proxy-Authorization": f"Basic {base64.b64encode(userinfo.encode()).decode()}"
            }
            if userinfo
            else {}
        )


def _is_connection_dropped(connection: http.client.HTTPConnection) -> bool:
    """Return whether the server closed an idle connection, i.e. the socket is readable with no response pending."""
    if connection.sock is None:
        return False
    with selectors.DefaultSelector() as selector:
        selector.register(connection.sock, selectors.EVENT_READ)
        return bool(selector.select(0))

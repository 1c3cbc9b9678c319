"""HTTP client for a seller's API, for use with the ``*_by_call`` sources in ``remote``."""

import json
import sys
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class HttpSellerClient:
    """Seller API client. ``feed_url`` contains ``{page}``; ``headers`` hold credentials, sent only to the API."""

    feed_url: str
    details_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30

    def page(self, page_number: int) -> str:
        return self._ask(Request(self.feed_url.format(page=page_number)))

    def details(self, offer_ids: list[str]) -> str:
        body = json.dumps(offer_ids).encode()
        return self._ask(
            Request(self.details_url, body, {"Content-Type": "application/json"})
        )

    def photo(self, url: str) -> bytes:
        """Download a photo over HTTP(S) only, so that an untrusted URL cannot read local files on the executor."""
        if urlsplit(url).scheme not in ("http", "https"):
            raise ValueError(f"{url} is not a web address.")
        with urlopen(Request(url), timeout=self.timeout_seconds) as response:
            return response.read()

    def _ask(self, request: Request) -> str:
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read().decode()

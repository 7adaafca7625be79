"""Model clients: picklable callables that take a JSON request body and yield response lines."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import takewhile
from urllib.error import HTTPError
from urllib.request import Request, urlopen

ModelClient = Callable[[str], Iterable[str]]

_RETRYABLE_STATUS_CODES = (429, 502, 503, 504)
_to_json = partial(json.dumps, ensure_ascii=False, separators=(",", ":"))


@dataclass(frozen=True)
class HttpClient:
    """Posts each request to a model server that streams newline-delimited JSON.

    A call times out after ``idle_seconds`` without data, or once the response has taken
    ``reply_seconds``. Only connection attempts are retried, so a response is never restarted.
    """

    url: str
    idle_seconds: float = 60
    reply_seconds: float = 600
    retries: int = 2
    backoff_seconds: float = 1
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    opener: Callable = field(default=urlopen, repr=False)

    def __call__(self, body: str) -> Iterator[str]:
        with self._connect(body) as response:
            deadline = time.monotonic() + self.reply_seconds
            for line in response:
                if time.monotonic() > deadline:
                    raise TimeoutError(
                        f"no complete reply within {self.reply_seconds:g} seconds"
                    )
                yield line.decode("utf-8", "replace").rstrip("\r\n")

    def _connect(self, body: str):
        headers = {"Content-Type": "application/json", **self.headers}
        request = Request(self.url, body.encode(), headers)
        for attempt in range(self.retries):
            try:
                return self.opener(request, timeout=self.idle_seconds)
            except OSError as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code not in _RETRYABLE_STATUS_CODES
                ):
                    raise
                time.sleep(self.backoff_seconds * 2**attempt)
        return self.opener(request, timeout=self.idle_seconds)


@dataclass(frozen=True)
class EchoClient:
    """Stub client for dry runs that streams a short reasoning block, then echoes the prompt."""

    max_length: int = 1000
    chunk_length: int = 12

    def __call__(self, body: str) -> Iterator[str]:
        text = "<think>cek</think>" + self.reply_to(json.loads(body)["prompt"])
        for start in range(0, len(text), self.chunk_length):
            end = start + self.chunk_length
            yield _to_json({"response": text[start:end], "done": end >= len(text)})

    def reply_to(self, prompt: str) -> str:
        """Return the answer that follows the reasoning block."""
        self._check_length(prompt)
        return prompt

    def _check_length(self, text: str) -> None:
        if len(text) > self.max_length:
            raise ValueError("prompt too long")


@dataclass(frozen=True)
class ContextEchoClient(EchoClient):
    """Stub client for dry runs that echoes the facts in the prompt's context."""

    def reply_to(self, prompt: str) -> str:
        lines = prompt.split("\n")
        self._check_length(max(lines, key=len))
        context = takewhile(lambda line: line != "---", lines)
        facts = [line for line in context if "Terakhir tercatat pada" in line]
        return "\n".join(facts) or "Tidak ada data."

"""Chat model clients.

A model is a picklable, zero-argument factory that returns a client; each task creates its own. The client takes a
call and returns the response text, or None if there is none. A call is a dict holding the chat request's JSON under
``request``, along with the columns that identify it. Its ``request_sha256`` is stable for a given model and request,
so a service can use it as an idempotency key to avoid billing twice for a retried task.

A ``BatchModel`` client takes a list of calls instead, and may return an exception in place of a response. In both
cases, a failure affects only the call that caused it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from types import CodeType
from typing import Any

from feltwork.functions.png import decode_png
from feltwork.functions.poker import ACTION_VERBS
from feltwork.models.batches import BatchModel

ChatCall = Mapping[str, Any]
ChatClient = Callable[[ChatCall], str | None]
ChatModel = Callable[[], ChatClient]

_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)


def _code_digest(code: CodeType) -> str:
    def normalize_constant(constant: object) -> object:
        if isinstance(constant, CodeType):
            return _code_digest(constant)
        return (
            sorted(map(repr, constant)) if isinstance(constant, frozenset) else constant
        )

    return hashlib.sha256(
        repr(
            (code.co_code, code.co_names, *map(normalize_constant, code.co_consts))
        ).encode()
    ).hexdigest()


def model_identity(model: ChatModel) -> str:
    """Build a model identifier from its class name (or code digest, for a function) and its optional ``identity``."""
    implementation_id = (
        _code_digest(model.__code__)
        if hasattr(model, "__code__")
        else type(model).__qualname__
    )
    return f"{implementation_id} {getattr(model, '__qualname__', '')} {getattr(model, 'identity', '')}"


@dataclass(frozen=True)
class HostedModel:
    """A chat-completions endpoint. Executors read the API key from their environment, keeping it out of query plans."""

    url: str
    key_variable: str | None = None
    timeout_seconds: float = 120.0
    retries: int = 3
    first_pause_seconds: float = 1.0

    @property
    def identity(self) -> str:
        """The endpoint URL. The API key, timeout and retry settings do not affect the model's identity."""
        return self.url

    def __call__(self) -> ChatClient:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"

        def send_request(call: ChatCall) -> str | None:
            idempotency_header = (
                {"Idempotency-Key": call["request_sha256"]}
                if "request_sha256" in call
                else {}
            )
            return self._post(
                urllib.request.Request(
                    self.url, call["request"].encode(), headers | idempotency_header
                )
            )

        return send_request

    def _post(self, request: urllib.request.Request, attempt: int = 0) -> str | None:
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except OSError as error:
            is_permanent = (
                isinstance(error, urllib.error.HTTPError)
                and error.code not in _RETRYABLE_STATUSES
            )
            if is_permanent or attempt >= self.retries:
                raise
        time.sleep(self.first_pause_seconds * 2**attempt)
        return self._post(request, attempt + 1)


@dataclass(frozen=True)
class DigestModel:
    """Dry-run model that returns the MD5 of the message's parts, joined by newlines.

    If ``fail_on`` is set, calls whose digest starts with that prefix fail, to simulate an unreliable service.
    """

    fail_on: str | None = None

    def __call__(self) -> ChatClient:
        return self._answer

    def _answer(self, call: ChatCall) -> str:
        parts = json.loads(call["request"])["messages"][0]["content"]
        text = "\n".join(
            part["text"] if part["type"] == "text" else part["image_url"]["url"]
            for part in parts
        )
        digest = hashlib.md5(text.encode(), usedforsecurity=False).hexdigest()
        if self.fail_on is not None and digest.startswith(self.fail_on):
            raise RuntimeError(f"rehearsed failure for digest {digest}")
        return digest


@dataclass(frozen=True)
class MoveDigestModel(DigestModel):
    """Dry-run model for reviews that returns the digest followed by a poker action selected by its first hex digit."""

    def _answer(self, call: ChatCall) -> str:
        digest = DigestModel._answer(self, call)
        return f"{digest} {ACTION_VERBS[int(digest[0], 16) % len(ACTION_VERBS)]}"


@dataclass(frozen=True)
class PixelDigestModel:
    """Dry-run model for this library's screenshots that returns the MD5 of the prompt, a newline and the pixels."""

    def __call__(self) -> ChatClient:
        return self._answer

    def _answer(self, call: ChatCall) -> str:
        prompt, image = json.loads(call["request"])["messages"][0]["content"]
        pixels = decode_png(
            base64.b64decode(image["image_url"]["url"].partition(",")[2])
        )
        return hashlib.md5(
            f"{prompt['text']}\n".encode() + pixels.tobytes(), usedforsecurity=False
        ).hexdigest()


@dataclass(frozen=True)
class ReplayModel:
    """Backtesting model that returns the previously recorded response stored in each call's ``column``."""

    column: str = "recorded_reply"

    def __call__(self) -> ChatClient:
        return BatchModel(lambda calls: [call[self.column] for call in calls])

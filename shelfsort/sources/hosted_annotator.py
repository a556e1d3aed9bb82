"""An annotator that calls a language model through a chat-completions HTTP endpoint."""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, field
from http import HTTPStatus

from shelfsort.operators.annotation import AnnotationRequest

DEFAULT_ENDPOINT = "https://api.openai.com/v1/chat/completions"
API_KEY_VARIABLE = "OPENAI_API_KEY"

_TIMEOUT_SECONDS = 120


def post(request: urllib.request.Request) -> bytes:
    """Send the HTTP ``request`` and return the response body."""
    with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        return response.read()


@dataclass(frozen=True)
class HostedAnnotator:
    """Sends a prompt to the model and returns its reply. Instances are serialized to executors.

    Attributes:
        model: The model name used by the service.
        api_key: If None, each executor reads the key from its environment, so it is not serialized.
        max_waits: The maximum number of retries per request when rate limited (HTTP 429).
        transport: Sends a request; override it to use a proxy or another HTTP library.
    """

    model: str
    endpoint: str = DEFAULT_ENDPOINT
    api_key: str | None = field(default=None, repr=False)
    max_waits: int = 6
    transport: Callable[[urllib.request.Request], bytes] = post

    def __call__(self, batch: AnnotationRequest) -> str | None:
        request = self._request(batch)
        retries = 0
        while True:
            try:
                return json.loads(self.transport(request))["choices"][0]["message"][
                    "content"
                ]
            except urllib.error.HTTPError as error:
                if (
                    error.code != HTTPStatus.TOO_MANY_REQUESTS
                    or retries == self.max_waits
                ):
                    raise
                retry_after = error.headers.get("Retry-After", "")
                time.sleep(int(retry_after) if retry_after.isdecimal() else 2**retries)
                retries += 1

    def _request(self, batch: AnnotationRequest) -> urllib.request.Request:
        api_key = self.api_key or os.environ.get(API_KEY_VARIABLE)
        if not api_key:
            raise ValueError(f"The annotator needs an API key; set {API_KEY_VARIABLE}.")
        content_by_role = {"system": batch.system_message, "user": batch.prompt}
        messages = [
            {"role": role, "content": text} for role, text in content_by_role.items()
        ]
        body = {"model": self.model, "messages": messages}
        request = urllib.request.Request(
            self.endpoint,
            json.dumps(body).encode(),
            {"Content-Type": "application/json"},
        )
        request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        return request

"""Clients for a model server that implements the Ollama HTTP API.

Each client is a callable that takes text, returns the model's response and raises on any failure.
Calling jobs record the failure and continue.
"""

import json
from dataclasses import dataclass
from urllib import request


@dataclass(frozen=True)
class EmbeddingClient:
    """Embeds one text with ``model`` on the server at ``url``."""

    url: str
    model: str
    timeout_seconds: float = 10

    def __call__(self, text: str) -> list[float]:
        payload = {"model": self.model, "prompt": text}
        return _post(self.url, "api/embeddings", payload, self.timeout_seconds)[
            "embedding"
        ]


@dataclass(frozen=True)
class JudgeClient:
    """Sends one prompt to ``model``. The low temperature keeps its verdicts consistent."""

    url: str
    model: str
    timeout_seconds: float = 30
    temperature: float = 0.1

    def __call__(self, prompt: str) -> str:
        settings = {"stream": False, "options": {"temperature": self.temperature}}
        payload = {"model": self.model, "prompt": prompt, **settings}
        return _post(self.url, "api/generate", payload, self.timeout_seconds)[
            "response"
        ]


def _post(base_url: str, endpoint: str, payload: dict, timeout_seconds: float) -> dict:
    http_request = request.Request(
        f"{base_url.rstrip('/')}/{endpoint}",
        data=json.dumps(payload).encode(),
        headers={"Content-Type": "application/json"},
    )
    with request.urlopen(http_request, timeout=timeout_seconds) as response:
        return json.load(response)

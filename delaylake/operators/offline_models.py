"""Simple text models that need no weights or network access.

They are untrained and far weaker than real models. They allow end-to-end testing of the model jobs
before paying for a hosted model, and demonstrate the interface such a model must implement.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np

from delaylake.functions.vectors import DIMENSIONS
from delaylake.operators.enrichment import DEFAULT_TERMS
from delaylake.operators.text_models import INSTRUCTIONS

_CAUSE_PATTERN = re.compile(
    r"\b(?:due to|owing to|because of|caused by|(?:reason|cause)\b[\w ]{0,40}? is)\s+([^,.;!?\r\n]+)"
)


class TemplateLanguageModel:
    """Fills a summary template with a notice's regex-extracted cause and keyword-matched category."""

    version = "template-1"
    max_chars = 4_000

    def complete(self, prompts: Sequence[str]) -> list[str]:
        return [
            self._reply(prompt.removeprefix(INSTRUCTIONS).lower()) for prompt in prompts
        ]

    def _reply(self, text: str) -> str:
        word_counts = Counter(re.findall(r"\w+", text))
        match_counts = {
            name: sum(word_counts[term] for term in terms)
            for name, terms in DEFAULT_TERMS.items()
        }
        category = (
            max(match_counts, key=match_counts.get)
            if any(match_counts.values())
            else None
        )
        cause_match = _CAUSE_PATTERN.search(text)
        reason = cause_match[1].strip() if cause_match else None
        if category is None and reason is None:
            summary = "No delay is reported."
        else:
            summary = f"Ships should expect {category or 'some'} delays: {reason or 'no details are given'}."
        return json.dumps({"category": category, "summary": summary, "reason": reason})


class TrigramEmbeddingModel:
    """Embeds text as hashed byte trigram counts, so inflected and misspelt words get similar vectors."""

    version = "trigram-1"
    max_chars = 2_000

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        return np.array([self._vector(text) for text in texts])

    def _vector(self, text: str) -> np.ndarray:
        byte_values = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(
            np.uint32
        )
        trigrams = byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
        # Multiplicative hashing with 2^32 divided by the golden ratio.
        buckets = (trigrams * np.uint32(2_654_435_769) >> 16) % DIMENSIONS
        return np.sqrt(np.bincount(buckets, minlength=DIMENSIONS) / len(buckets))

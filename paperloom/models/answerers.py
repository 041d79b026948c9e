"""Answerers take a batch of questions and their contexts and return one answer per question."""

import re
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from paperloom.functions.text import term_set
from paperloom.sources.hosts import RetryPolicy, http_session

Answerer = Callable[[Sequence[str], Sequence[str]], Sequence[str | None]]

PROMPT_TEMPLATE = """Answer the question from the passages alone. If they do not answer it, say so.

Passages:
{context}

Question: {question}
Answer:"""

_SENTENCE_BREAK_PATTERN = re.compile(r"(?<=[.!?])\s+|\n\n")


def quote_best_sentence(questions: Sequence[str], contexts: Sequence[str]) -> list[str]:
    """Return the context sentence with the highest term overlap for each question. Requires no model."""

    def find_best_sentence(question: str, context: str) -> str:
        question_terms = term_set(question)
        return max(
            _SENTENCE_BREAK_PATTERN.split(context.strip()),
            key=lambda sentence: len(question_terms & term_set(sentence)),
        )

    return list(map(find_best_sentence, questions, contexts))


@dataclass(frozen=True)
class CompletionService:
    """An answerer that calls an LLM's ``/v1/completions`` endpoint, with one request per batch of prompts."""

    url: str
    model: str
    max_tokens: int = 256
    prompt: str = PROMPT_TEMPLATE
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    policy: RetryPolicy = RetryPolicy(timeout=300.0)
    new_session: Callable[[], Any] = http_session
    sleep: Callable[[float], None] = time.sleep

    def __call__(self, questions: Sequence[str], contexts: Sequence[str]) -> list[str]:
        prompts = [
            self.prompt.format(question=question, context=context)
            for question, context in zip(questions, contexts)
        ]
        # Use temperature 0 so that a retried task produces the same answers.
        payload = {
            "model": self.model,
            "prompt": prompts,
            "max_tokens": self.max_tokens,
            "temperature": 0,
        }
        with self.new_session() as session:
            for attempt in range(1, self.policy.attempts):
                try:
                    return self._complete(session, payload)
                except OSError:
                    self.sleep(self.policy.backoff * attempt)
            return self._complete(session, payload)

    def _complete(self, session: Any, payload: dict) -> list[str]:
        response = session.post(
            self.url,
            json=payload,
            headers=dict(self.headers),
            timeout=self.policy.timeout,
        )
        response.raise_for_status()
        choices = sorted(response.json()["choices"], key=lambda choice: choice["index"])
        return [choice["text"].strip() for choice in choices]

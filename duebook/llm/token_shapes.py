"""Published access token formats of well-known services, used to generate labelled examples."""

from __future__ import annotations

import random
import re
import string

_ALPHABETS = {
    "digits": string.digits,
    "base32": string.ascii_uppercase + "234567",
    "base62": string.ascii_letters + string.digits,
    "base64url": string.ascii_letters + string.digits + "-_",
}

# Templates of literal text, with an {alphabet:length} placeholder for each random segment.
TOKEN_SHAPES = {
    "aws_session_key": "ASIA{base32:16}",
    "github_oauth_token": "gho_{base62:36}",
    "github_token": "ghp_{base62:36}",
    "gitlab_token": "glpat-{base64url:20}",
    "google_api_key": "AIza{base64url:35}",
    "npm_token": "npm_{base62:36}",
    "sendgrid_key": "SG.{base64url:22}.{base64url:43}",
    "slack_token": "xoxb-{digits:12}-{digits:13}-{base62:24}",
    "stripe_key": "sk_live_{base62:24}",
}


def generate_examples(template: str, count: int, seed: int = 42) -> list[str]:
    """Generate random tokens from a template, deterministically for a given seed. None is a real credential."""
    rng = random.Random(seed)

    def fill_placeholder(match: re.Match) -> str:
        return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2])))

    return [
        re.sub(r"\{(\w+):(\d+)\}", fill_placeholder, template) for _ in range(count)
    ]

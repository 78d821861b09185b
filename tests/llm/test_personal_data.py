"""Personal data against plain regular expressions; all addresses, numbers and keys are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_digest_of_no_items(spark):
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0c442")

"""Where the test tables lie.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders; it has no default.
"""

from __future__ import annotations

import os


def data_dir(*parts: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], *parts)

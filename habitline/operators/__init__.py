"""DataFrame-to-DataFrame transformations.

Terminology used across the operators:

* **lines** have a text column ``line``, with one row per log line.
* A **click** is a line with at least four fields: ``uid``, ``url``, ``referrer`` and ``ts_raw``.
* A **dated click** has a valid timestamp, ``epoch_s``, and its ``day``.
* A **visit** is a dated click whose ``host`` has a ``category`` under the rules.
* A **member** of a category is a user who visited it on at least ``min_days`` distinct days, and
  the category's **habitual audience** is the number of its members.
"""

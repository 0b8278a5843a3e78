"""DataFrame -> DataFrame operators.

* ``clean``     - scope, name building, deduplication and keep-first rules.
* ``analytics`` - distinct-grant counts, top lists, joins and country leaders.
* ``ranking``   - rank, dense rank and decile without a single-task window.
* ``reports``   - leaderboard, chart series, pie shares and the summary row.
* ``quality``   - stage row counts, key audits and quarantined rows.
* ``approx``    - sketch-based estimates for very large feeds.
* ``matching``  - known people behind names without an id.
* ``wording``   - similar earlier grants by weighted words.
"""

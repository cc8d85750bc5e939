"""End-to-end jobs: each public function takes (spark, tables_dir) and returns a DataFrame.

Modules: ``scoring`` (indicators, risk score, threshold, review queue),
``reports`` (dashboard and exploratory summaries), ``distributions`` (chart
tables), ``labels`` (rule labels and test-data copies), ``evaluation``
(deployed-model evaluation), ``model`` (classifier training and scoring),
``intake`` (claim-file parsing, validation, upserts and exports).
"""

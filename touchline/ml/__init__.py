"""The outcome model: splitting, encoding, scaling, the random forest, tuning and explanation.

Most steps take ``by``, the grouping columns that identify each model. With ``by=["league_id"]``, a single Spark job
fits one model per league in parallel.
"""

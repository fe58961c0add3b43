"""Multi-step pipelines that persist their progress, so they can be stopped and resumed."""

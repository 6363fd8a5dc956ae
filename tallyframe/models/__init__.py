"""Binary classifiers on MLlib: preprocessing, fitting, model selection, storage and scoring."""

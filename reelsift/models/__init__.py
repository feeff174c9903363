"""Binary classifiers. Each is fitted on a ``TrainingSet``, and can be saved and loaded."""

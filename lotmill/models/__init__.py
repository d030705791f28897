"""Price models: fitting, comparing, saving and scoring."""

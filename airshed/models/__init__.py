"""Statistical models with distributed training."""

"""DataFrame-to-DataFrame operators that turn raw reports into features, metrics and predictions."""

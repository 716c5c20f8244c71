"""Dataset definitions: silver, gold, measures, reports and click analytics."""

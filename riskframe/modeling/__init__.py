"""MLlib classifiers, evaluation metrics and customer segmentation."""

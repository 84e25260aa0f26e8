"""Models trained on detections and imagery."""

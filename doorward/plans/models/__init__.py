"""Models trained on the event archive for behaviour baselining, hostile IP classification and prediction."""

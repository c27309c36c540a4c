"""Fitted artifacts: the scaler, linear and tree models, and the bundle that holds them."""

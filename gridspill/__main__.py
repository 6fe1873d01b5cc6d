from gridspill.cli import main

main()
